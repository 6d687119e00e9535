"""Words of whole Arrow columns: text between ASCII white space, as numbers into a dictionary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words:
    """The words of every text of a column, one after another.

    Text ``i`` has the words ``ends[i] - counts[i]`` to ``ends[i]``; a null text has none.
    ``ids`` are positions in ``vocabulary``, so equal words have equal ids.
    """

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = lists.flatten().dictionary_encode()
        ids = coded.indices.to_numpy()
        # White space at either end of a text leaves an empty word there.
        real = ids != pc.index(coded.dictionary, "").as_py()
        before = np.concatenate([[0], np.cumsum(real)])
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        self.vocabulary = coded.dictionary
        self.ids = ids[real]
        self.ends = before[bounds[1:]]
        self.counts = self.ends - before[bounds[:-1]]

    def joined(self, keep: np.ndarray | None = None) -> pa.Array:
        """Each text's words, or those that the mask keeps, with one blank between them."""
        keep = np.ones(len(self.ids), dtype=bool) if keep is None else keep
        before = np.concatenate([[0], np.cumsum(keep)])
        offsets = before[np.concatenate([[0], self.ends])]
        kept = self.vocabulary.take(pa.array(self.ids[keep]))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, type=pa.int32()), kept), " ")
