"""The jobs: fact build and checks, blacklist, terminal history, owners, rules and reports."""
