"""Substring deduplication across documents, using a count-min sketch as a prefilter.

Most word windows in a corpus are unique, and grouping them all would shuffle several times the
size of the text.

1. Each block of documents counts its windows in a count-min sketch (Cormode and Muthukrishnan
   2005), and the sketches are merged. The width scales with the corpus, so the merged sketch never
   saturates. It remains a table, partitioned by cell range, and is joined rather than broadcast.
2. A window's estimated count is the minimum of its cells, which never underestimates. Only windows
   estimated to occur in at least two documents are grouped by hash to find their first document.
   Each block emits a window once, so even a passage in a third of all documents is not a hot key.
3. Each block looks up which of its windows occur in an earlier document and removes them.

Windows are identified by a 64-bit hash, compared only within a block or a similarly sized bucket
assigned by a second hash. The collision rate is about one window in 10^13 at any corpus size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm import arrays, counting
from ebbtide.llm.counting import Blocks, KeySpace, get_corpus_counts
from ebbtide.llm.words import WordIndex

WINDOW = 13
_MAX_DOC_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class SketchSettings:
    """Count-min sketch depth and width (cells per byte of text). Neither affects the output.

    With six-byte words, the defaults give a false positive for about one unique window in forty.
    """

    depth: int = 2
    cells_per_byte: float = 1.0
    block_bytes: int | None = None


DEFAULT_SKETCH = SketchSettings()


def find_repeats(
    docs: DataFrame, window: int = WINDOW, sketch: SketchSettings = DEFAULT_SKETCH
) -> DataFrame:
    """Remove all words covered by a window that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, the remaining ``text``, ``n_words``,
    ``n_removed`` and ``removed_spans`` (zero-based, end-exclusive word positions). Words are
    removed with their trailing whitespace, and all other text is preserved. Windows are matched
    against the full original texts.

    Repeats within a document are kept, so rows with the same id are not deduplicated against each
    other. Null ids sort last. Null, empty and short texts are unchanged. Other columns are ignored.
    """
    return _deduplicate_substrings(
        docs.select(F.col("doc_id").cast("long"), "text"), window, sketch
    )


def remove_repeats(
    docs: DataFrame, window: int = WINDOW, sketch: SketchSettings = DEFAULT_SKETCH
) -> DataFrame:
    """Deduplicate ``text`` as in :func:`find_repeats`, preserving the input columns.

    Rows that lose all their words are dropped.
    """
    other_columns = F.struct("*").dropFields("text").alias("others")
    deduped_df = _deduplicate_substrings(
        docs.select(F.col("doc_id").cast("long"), "text", other_columns), window, sketch
    )
    return deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    ).select(
        [
            name if name == "text" else F.col("others")[name].alias(name)
            for name in docs.columns
        ]
    )


def find_candidate_repeats(
    blocks: Blocks, window: int, sketch: SketchSettings
) -> DataFrame:
    """Return the windows that pass the prefilter, with one row per block and hash bucket.

    Each row holds the window hashes and, for each, its first document id and position in the block.
    """
    depth, num_buckets = sketch.depth, blocks.count
    key_space = KeySpace(
        blocks.count, max(1, round(sketch.cells_per_byte * blocks.mean_bytes))
    )

    def compute_cell_hashes(hashes: np.ndarray, row: int) -> np.ndarray:
        return arrays.mix64(arrays.salt_hashes(hashes, row))

    def sketch_block(docs: pa.Table) -> list[np.ndarray]:
        words = WordIndex(docs["text"])
        _, hashes = words.once_per_text(window, words.window_ends(window))
        return [compute_cell_hashes(hashes, row) for row in range(depth)]

    def filter_block(docs: pa.Table, count_lookups: pa.Table) -> pa.Table:
        docs = _sort_block(docs)
        words = WordIndex(docs["text"])
        ends, hashes = words.once_per_text(window, words.window_ends(window))
        is_candidate = np.ones(len(ends), bool)
        for row in range(depth):
            is_candidate &= (
                get_corpus_counts(
                    compute_cell_hashes(hashes, row), count_lookups, row, key_space
                )
                > 1
            )
        hashes, first_indices = np.unique(hashes[is_candidate], return_index=True)
        ends = ends[is_candidate][first_indices]
        bucket_ids = (words.grams(window, ends, seed=1) % num_buckets).astype(np.int32)
        order = np.lexsort((ends, bucket_ids))
        offsets = arrays.get_run_offsets(bucket_ids[order])
        columns = {
            "block": pa.repeat(docs["block"][0], len(offsets) - 1),
            "home": bucket_ids[order[offsets[:-1]]],
            "hashes": arrays.to_binary_array(hashes[order], offsets),
            "doc_ids": arrays.pack_ascending(
                _ids(docs)[words.owners[ends[order]]], offsets
            ),
            "ends": arrays.pack_ascending(ends[order], offsets),
        }
        return pa.table(columns)

    sketches = counting.count_hashes_by_block(blocks, sketch_block, key_space)
    estimates = counting.lookup_counts(sketches, counting.merge(sketches, min_count=2))
    schema = "block int, home int, hashes binary, doc_ids binary, ends binary"
    return counting.apply_with_lookups(blocks, estimates, filter_block, schema)


def _deduplicate_substrings(
    docs: DataFrame, window: int, sketch: SketchSettings
) -> DataFrame:
    """Return the ``_RESULT_SCHEMA`` columns, followed by any input columns after id and text."""
    if window < 1:
        raise ValueError("a window has at least one word")
    passthrough_columns = docs.columns[2:]

    def deduplicate_block(block: pa.Table, duplicates: pa.Table) -> pa.Table:
        block = _sort_block(block)
        words = WordIndex(block["text"])
        result = _remove_flagged_words(
            block, words, _flag_duplicate_words(block, words, duplicates, window)
        )
        for name in passthrough_columns:
            result = result.append_column(name, block[name])
        return result

    blocks = counting.deal_blocks(docs, sketch.block_bytes)
    candidates = find_candidate_repeats(blocks, window, sketch)
    duplicates = candidates.groupBy("home").applyInArrow(
        _find_cross_block_duplicates, "block int, ends binary"
    )
    schema = ", ".join(filter(None, [_RESULT_SCHEMA, docs.schema[2:].toDDL()]))
    return counting.apply_with_lookups(blocks, duplicates, deduplicate_block, schema)


def _sort_block(docs: pa.Table) -> pa.Table:
    """Sort a block so that its order is deterministic across passes and task retries."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _ids(docs: pa.Table) -> np.ndarray:
    return docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()


def _find_cross_block_duplicates(candidates: pa.Table) -> pa.Table:
    """Group windows by exact hash and return, per block, those with a smaller doc id elsewhere."""
    group_ids, distinct = arrays.group(
        arrays.to_byte_buffer(candidates["hashes"])[0].view(np.uint64)
    )
    doc_ids = arrays.unpack_ascending(candidates["doc_ids"])[0].view(np.int64)
    min_doc_ids = np.full(len(distinct), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[group_ids]
    ends, row_offsets = arrays.unpack_ascending(candidates["ends"])
    source_rows = arrays.get_parent_indices(row_offsets)[is_duplicate]
    offsets = arrays.get_run_offsets(source_rows)
    block_ids = candidates["block"].take(source_rows[offsets[:-1]])
    return pa.table(
        {"block": block_ids, "ends": arrays.pack_ascending(ends[is_duplicate], offsets)}
    )


def _flag_duplicate_words(
    docs: pa.Table, words: WordIndex, duplicates: pa.Table, window: int
) -> np.ndarray:
    """Flag words in windows that also occur under a smaller doc id, in this block or another."""
    ends = words.window_ends(window)
    group_ids, distinct = arrays.group(words.grams(window, ends))
    doc_ids = _ids(docs)[words.owners[ends]]
    min_doc_ids = np.full(len(distinct), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)
    duplicate_ends = np.sort(
        arrays.unpack_ascending(duplicates["ends"])[0].astype(ends.dtype)
    )
    is_cross_block_duplicate = np.zeros(len(distinct), bool)
    is_cross_block_duplicate[group_ids[np.searchsorted(ends, duplicate_ends)]] = True
    return words.covered(
        window,
        ends[is_cross_block_duplicate[group_ids] | (doc_ids > min_doc_ids[group_ids])],
    )


def _remove_flagged_words(
    docs: pa.Table, words: WordIndex, is_removed: np.ndarray
) -> pa.Table:
    """Remove the flagged words from each text and report the removed spans."""
    run_offsets = arrays.get_run_offsets(np.where(is_removed, words.owners, -1))
    is_removed_run = is_removed[run_offsets[:-1]]
    span_starts = run_offsets[:-1][is_removed_run]
    span_ends = run_offsets[1:][is_removed_run]
    doc_indices = words.owners[span_starts]
    span_offsets = np.searchsorted(doc_indices, np.arange(docs.num_rows + 1))
    spans = {
        "start": span_starts - words.bounds[doc_indices],
        "end": span_ends - words.bounds[doc_indices],
    }

    byte_starts = words.starts[span_starts]
    next_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_ends = np.minimum(next_starts, words.text_bounds[doc_indices + 1])
    boundaries = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(words.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    text_offsets = (
        words.text_bounds
        - arrays.lengths_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    texts = arrays.to_binary_array(words.data[keep_mask], text_offsets).view(
        pa.string()
    )
    columns = {
        "doc_id": docs["doc_id"],
        "text": pc.if_else(docs["text"].is_valid(), texts, None),
        "n_words": words.counts,
        "n_removed": arrays.count_true(is_removed, words.bounds),
        "removed_spans": arrays.to_list_array(
            pa.record_batch(spans).to_struct_array(), span_offsets
        ),
    }
    return pa.table(columns)
