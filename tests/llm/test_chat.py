"""Formatted conversations read back exactly."""

import hashlib

from cardwatch.llm import chat

# Made-up turns, some with the template's own control strings.
ODD = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "a\\<\\\\|b<|", "", "plain\n"]


def test_escaping_is_reversible():
    for text in [*ODD, "<|", "<\\", "<\\\\\\|x<|<|"]:
        assert chat.unescaped(chat.escaped(text)) == text and "<|" not in chat.escaped(text)


def test_examples_and_reading_back(spark):
    rows = [(1, 0, "system", ODD[0]), (1, 1, "user", ODD[1]), (1, 2, "assistant", ODD[2]), (1, 3, "user", "more"), (1, 4, "assistant", ODD[0]),
            (2, 0, "user", "no reply"), (3, 0, "assistant", None), (3, 0, None, ODD[4]), (3, 1, "a\nb\\n", "x"), (3, 1, "a\nb\\n", "x"), (None, None, "user", "y")]
    turns = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, example string")
    made = chat.examples(turns).collect()
    first = sorted((r for r in made if r.conv_id == 1), key=lambda r: r.example)
    assert [r.n_turns for r in first] == [3, 5] and first[1].text.startswith(first[0].text)
    assert [chat.unescaped(r.text[r.loss_start : r.loss_end]) for r in first] == [ODD[2], ODD[0]]
    assert {r.conv_id: sum(x.whole for x in made if x.conv_id == r.conv_id) for r in made} == {1: 1, 2: 1, 3: 1, None: 1}
    got = {r.conv_id: r for r in chat.read_back(chat.examples(turns)).collect()}
    for conv, r in got.items():
        own = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv)
        loss = "".join(text for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.loss_chars) == (len(own), len(loss))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for _, a, b in own).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.read_back(chat.examples(turns.limit(0))).count() == 0
