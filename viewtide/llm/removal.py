"""Remove byte ranges from document text."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, collect_set, sort_array, struct

from viewtide.llm.corpus import DOCUMENT_KEYS, join_on_document_keys
from viewtide.llm.tasks import map_slices

_RUNS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def remove_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove the given byte ``ranges``, which may overlap, from ``texts``.

    Both inputs must have the document key columns. ``texts`` also needs a binary ``text`` column, and ``ranges``
    needs ``start`` and ``end``. Any other columns in ``ranges`` are passed through as fields of each range.

    Returns each row's ``doc_id``, original size ``n_bytes``, ``kept`` bytes, merged ``removed`` ranges and sorted
    input ``ranges``.
    """
    range_struct = struct(
        "start",
        "end",
        *(
            name
            for name in ranges.columns
            if name not in (*DOCUMENT_KEYS, "start", "end")
        ),
    )
    ranges_by_doc = ranges.groupBy(*DOCUMENT_KEYS).agg(
        sort_array(collect_set(range_struct)).alias("ranges")
    )
    joined = join_on_document_keys(texts, ranges_by_doc).select(
        "doc_id", "text", coalesce("ranges", array()).alias("ranges")
    )
    schema = (
        "doc_id long, n_bytes long, kept binary, removed array<struct<start long, end long>>, "
        f"ranges {joined.schema['ranges'].dataType.simpleString()}"
    )
    return map_slices(joined, _remove_batch_ranges, schema)


def _remove_batch_ranges(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["text"].to_pylist()
    ranges = batch["ranges"].flatten()
    removed = [[] for _ in texts]
    row_indices = batch["ranges"].value_parent_indices()
    columns = (row_indices, ranges.field("start"), ranges.field("end"))
    for row, start, end in zip(*(column.to_numpy().tolist() for column in columns)):
        runs = removed[row]
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(runs[-1][1], end))
        else:
            runs.append((start, end))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": [len(text) for text in texts],
            "kept": list(map(_remove_runs, texts, removed)),
            "removed": pa.array(removed, _RUNS_TYPE),
            "ranges": batch["ranges"],
        }
    )


def _remove_runs(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    boundaries = [0, *(offset for run in runs for offset in run), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[0::2], boundaries[1::2])
    )
