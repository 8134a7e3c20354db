"""Arrow and NumPy helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_SLICE_BYTES = 2 << 20
_SHORT_POSTING_LIST_THRESHOLD = 8
_KEYS_PER_MATMUL = 2048

Fields = Mapping[str, pa.Array | np.ndarray]


def iter_text_slices(batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Yield whole texts in slices of a few megabytes, so working memory is independent of the batch size.

    Nulls become empty strings.
    """
    for batch in batches:
        texts = batch.fill_null("")
        slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
        for start, stop in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
        ):
            yield texts[start:stop]


def map_texts(
    text: Column,
    compute_fields: Callable[[Iterator[pa.Array]], Iterator[Fields]],
    schema: str,
) -> Column:
    """Map each text to a struct with an Arrow UDF.

    `compute_fields` runs once per task and yields the struct fields for each slice from `iter_text_slices`.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for fields in compute_fields(iter_text_slices(batches)):
            yield pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return arrow_udf(process_batches, schema)(text)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 64-bit hash of every word, in reading order."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    return (
        tokens.value_parent_indices().filter(is_word).to_numpy(),
        hashes[encoded.indices.to_numpy()],
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), values
    )


def to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


class InvertedIndex(NamedTuple):
    """An inverted index over a few hundred sets, stored as distinct (key, set id) postings sorted by key."""

    keys: np.ndarray
    members: np.ndarray
    n_sets: int


def build_inverted_index(
    set_ids: np.ndarray, keys: np.ndarray, n_sets: int
) -> InvertedIndex:
    """Build an inverted index from entries that are already sorted by set id."""
    order = np.argsort(keys, kind="stable")
    keys, set_ids = keys[order], set_ids[order]
    is_first = np.ones(len(keys), bool)
    is_first[1:] = (keys[1:] != keys[:-1]) | (set_ids[1:] != set_ids[:-1])
    return InvertedIndex(keys[is_first], set_ids[is_first], n_sets)


def count_shared_keys(left: InvertedIndex, right: InvertedIndex) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Short posting lists are scanned. Long ones, caused by near-duplicates, are faster to count by matrix multiplication.
    """
    counts = np.zeros((left.n_sets, right.n_sets))
    starts = np.searchsorted(right.keys, left.keys)
    lengths = np.searchsorted(right.keys, left.keys, "right") - starts
    active = np.flatnonzero(lengths <= _SHORT_POSTING_LIST_THRESHOLD)
    for offset in range(lengths[active].max(initial=0)):
        active = active[lengths[active] > offset]
        np.add.at(
            counts.ravel(),
            left.members[active] * right.n_sets
            + right.members[starts[active] + offset],
            1.0,
        )
    frequent_keys = np.unique(left.keys[lengths > _SHORT_POSTING_LIST_THRESHOLD])
    for start in range(0, len(frequent_keys), _KEYS_PER_MATMUL):
        keys = frequent_keys[start : start + _KEYS_PER_MATMUL]
        counts += (
            _build_incidence_matrix(left, keys) @ _build_incidence_matrix(right, keys).T
        )
    return counts


def _build_incidence_matrix(index: InvertedIndex, keys: np.ndarray) -> np.ndarray:
    """Build a set-by-key matrix with 1 where the set contains the key. `keys` must be sorted."""
    span = slice(
        np.searchsorted(index.keys, keys[0]),
        np.searchsorted(index.keys, keys[-1], "right"),
    )
    columns = np.searchsorted(keys, index.keys[span])
    is_match = keys[columns] == index.keys[span]
    matrix = np.zeros((index.n_sets, len(keys)), np.float32)
    matrix[index.members[span][is_match], columns[is_match]] = 1
    return matrix
