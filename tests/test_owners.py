"""Cards meet their owners on exact text."""

from cardwatch.plans.owners import with_owner

CARDS = ["4000 1111 2222 3333", "4000 1111 2222 3333\n", "4000111122223333", "0000 0000 0000 0001", "-1", "", "４000 1111 2222 3333", None]


def test_each_card_number_finds_only_its_own_owner(spark):
    """The numbers are made up for this test."""
    owners = spark.createDataFrame([(c, f"owner {i}") for i, c in enumerate(CARDS)], "card_num string, client_id string")
    used = spark.createDataFrame([(c, i) for i, c in enumerate(CARDS)], "card_num string, n int")
    found = {(r.n, r.client_id, r.card_num) for r in with_owner(used, owners).collect()}
    assert found == {(i, f"owner {i}", c) for i, c in enumerate(CARDS) if c is not None}
