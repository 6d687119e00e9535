"""Chat formatting by prefix-target expansion: one training example for each assistant turn.

An example holds the conversation up to and including one assistant turn, and only that
reply is trainable.  Turns are marked by control strings; the same strings inside a text
are escaped, so the turns can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.batches import slices

START, END = "<|im_start|>", "<|im_end|>"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n([\s\S]*?)<\|im_end\|>\n")
EXAMPLES = "conv_id long, example int, n_turns int, text string, loss_start int, loss_end int, whole boolean"
# Examples are handed on when they hold this many characters.
FLUSH_CHARS = 4 << 20


def escaped(text: str) -> str:
    """Put one more backslash into each ``<|``, so that no control string is left in a text."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    """Undo ``escaped``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def opened(role: str) -> str:
    """The mark that begins a turn; a line end in a role is written as backslash and n."""
    return START + escaped(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"


def turns_of(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(unescaped(re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)), unescaped(text)) for role, text in TURN.findall(formatted)]


def examples(turns: DataFrame) -> DataFrame:
    """Expand (conv_id, turn, role, text) into examples: the text, and where its trainable part lies.

    Turns stand by number, those of equal number by role and text; a null role or text
    is empty and repeated rows are turns of their own.  ``whole`` marks the example that
    holds all turns: the last reply's, or one with nothing trainable where no reply ends
    the conversation.  Positions count code points, the end is exclusive.  Conversations
    stream through sorted partitions, so a task holds one conversation's text and not a
    table of its prefixes.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int32()), ("n_turns", pa.int32()), ("text", pa.string()),
                            ("loss_start", pa.int32()), ("loss_end", pa.int32()), ("whole", pa.bool_())])
        out: list[tuple] = []
        now, prefix, number, n_turns, reply = (), "", 0, 0, None

        def closed() -> list[tuple]:
            """The last example of a conversation, known as such only when the next one begins."""
            if not now:
                return []
            span = reply or (len(prefix), len(prefix))
            return [(*now, number + 1, n_turns, prefix, *span, True)]

        for part in slices(batches, "text"):
            for conv_id, role, text in zip(*(part.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if now != (conv_id,):
                    out += closed()
                    now, prefix, number, n_turns, reply = (conv_id,), "", 0, 0, None
                elif reply:
                    number += 1
                    out.append((conv_id, number, n_turns, prefix, *reply, False))
                begin, body = opened(role), escaped(text)
                reply = (len(prefix) + len(begin), len(prefix) + len(begin) + len(body)) if role == "assistant" else None
                prefix += begin + body + END + "\n"
                n_turns += 1
                if sum(len(x[3]) for x in out) > FLUSH_CHARS:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in out], schema=schema)
                    out = []
        out += closed()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in out], schema=schema)

    return rows.mapInArrow(run, EXAMPLES)


def read_back(examples: DataFrame) -> DataFrame:
    """One row per conversation, from the formatted texts alone: its turns and its trainable text.

    ``turns_sha256`` covers role, line end, text and line end of each turn,
    ``loss_sha256`` and ``loss_chars`` the trainable texts in order.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for x in part.to_pylist():
                turns = turns_of(x["text"]) if x["whole"] else []
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode("utf-8")).hexdigest()
                rows.append((x["conv_id"], x["example"], len(turns), digest if x["whole"] else None,
                             unescaped(x["text"][x["loss_start"] : x["loss_end"]]), len(x["text"])))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["conv_id", "example", "n_turns", "turns_sha256", "loss", "chars"]
            yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    parsed = examples.mapInArrow(run, "conv_id long, example int, n_turns long, turns_sha256 string, loss string, chars long")
    loss = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: x["loss"]), "")
    return parsed.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), loss.alias("loss"), F.sum("chars").alias("formatted_chars"),
    ).select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
             F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
