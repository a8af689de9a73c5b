"""Vectorized work on batches of texts inside Python tasks."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodline.llm.frames import prepare_python_tasks, sanitize_text, with_struct_fields

ComputeFn = Callable[[pa.Array], Mapping[str, object]]

SLICE_BYTES = 1 << 20

# The two multipliers of the SplitMix64 finalizer.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def with_text_fields(
    frame: DataFrame,
    text: str,
    compute: ComputeFn,
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of `schema`, which `compute` returns by name for an array of whole texts.

    Only the texts go to Python, where they are worked off in slices to keep its memory flat.
    """
    prepare_python_tasks(frame.sparkSession)
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def on_texts(texts: pa.Array) -> pa.Array:
        results = map(compute, iter_slices(texts, slice_bytes))
        parts = (pa.record_batch(columns, arrow_schema) for columns in results)
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    # Catalyst would compute a deterministic function again for every filter on its result.
    function = F.arrow_udf(on_texts, fields).asNondeterministic()
    return with_struct_fields(frame, function(sanitize_text(text)), fields.names)


def iter_slices(texts: pa.Array, n_bytes: int) -> Iterator[pa.Array]:
    """Runs of consecutive texts, each of about `n_bytes` plus one text at most."""
    slice_no = offsets_from_sizes(numbers(pc.binary_length(texts)))[:-1] // n_bytes
    edges = [0, *(np.flatnonzero(np.diff(slice_no)) + 1), len(texts)]
    return (texts[start:end] for start, end in pairwise(edges))


def numbers(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow numbers or flags as a NumPy array."""
    return values.to_numpy(zero_copy_only=False)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Cut the values into consecutive lists of these sizes."""
    return pa.ListArray.from_arrays(
        pa.array(offsets_from_sizes(sizes), pa.int32()), values
    )


def mix(hashes: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that each bit depends on all others."""
    hashes = (hashes ^ (hashes >> 30)) * _HASH_MULTIPLIERS[0]
    hashes ^= hashes >> 27
    hashes *= _HASH_MULTIPLIERS[1]
    hashes ^= hashes >> 31
    return hashes


@dataclass(frozen=True)
class Pieces:
    """The words or lines of some texts, in order. Pieces that are all white space are left out.

    Attributes:
        distinct: Each different piece once.
        ids: For each piece, its place in `distinct`.
        text_no: For each piece, the text that it is from.
    """

    distinct: pa.Array
    ids: np.ndarray
    text_no: np.ndarray
    n_texts: int

    @classmethod
    def words(cls, texts: pa.Array) -> "Pieces":
        """The runs of anything but ASCII white space."""
        return cls._of(pc.ascii_split_whitespace(texts))

    @classmethod
    def lines(cls, texts: pa.Array) -> "Pieces":
        """What stands between line feeds."""
        return cls._of(pc.split_pattern(texts, "\n"))

    @classmethod
    def _of(cls, split: pa.ListArray) -> "Pieces":
        encoded = split.flatten().dictionary_encode()
        ids = numbers(encoded.indices)
        text_no = numbers(split.value_parent_indices())
        is_filled = (
            numbers(pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary))) > 0
        )
        kept = is_filled[ids]
        return cls(encoded.dictionary, ids[kept], text_no[kept], len(split))

    def count(self) -> np.ndarray:
        """The number of pieces of each text."""
        return np.bincount(self.text_no, minlength=self.n_texts)

    def total(self, measure: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        """The sum of a measure over the pieces of each text. Equal pieces are measured once."""
        values = numbers(measure(self.distinct))[self.ids]
        return np.bincount(self.text_no, values, self.n_texts).astype(np.int64)
