"""Row-wise text functions over Arrow batches, with outputs of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Bytes of text that are handled together by functions on many texts at once.
AT_ONCE = 1 << 22
# Characters of input text after which the rows made so far are handed on.
FLUSH_CHARS = 4_000_000


def sent_to_tasks(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """A function that gives ``value``, of bounded size, in any task.

    The value's class goes along, so workers need not have this library.  A worker keeps
    the value from one task to the next.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get() -> Any:
        if not hasattr(sent, "opened"):
            sent.opened = pickle.loads(sent.value)
        return sent.opened

    return get


def map_texts(docs: DataFrame, text: str, make: Callable[[], Callable[[str | None], tuple]],
              added: str, keep: list[str] | None = None) -> DataFrame:
    """Add the columns ``added`` (a DDL schema), computed from the column ``text``.

    ``make()`` runs once per task and returns the function that maps one text
    (or None) to a tuple of the added values.  Columns in ``keep`` (default:
    all) pass through unchanged; one that clashes with an added name gives way
    to it.
    """
    new = _parse_datatype_string(added)
    names = set(new.fieldNames())
    passed = [f for f in docs.schema if f.name in (docs.columns if keep is None else keep)
              and f.name not in names]
    schema = StructType(passed + list(new))
    arrow = to_arrow_schema(schema)
    inner = "__text"
    source = docs.select(*[docs[f.name] for f in passed], docs[text].alias(inner))
    width = len(passed)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts, start, rows, size = batch.column(width), 0, [], 0
            for i in range(batch.num_rows):
                value = texts[i].as_py()
                rows.append(function(value))
                size += len(value or "")
                if size >= FLUSH_CHARS or i + 1 == batch.num_rows:
                    part = batch.slice(start, len(rows))
                    made = [pa.array(column, type=arrow.field(width + k).type)
                            for k, column in enumerate(zip(*rows))]
                    kept = [part.column(k).cast(arrow.field(k).type) for k in range(width)]
                    yield pa.RecordBatch.from_arrays(kept + made, schema=arrow)
                    start, rows, size = i + 1, [], 0

    return source.mapInArrow(run, schema)


def text_groups(texts: pa.Array, at_once: int = AT_ONCE) -> Iterator[tuple[int, int, list[bytes]]]:
    """First and last row of ranges of texts with about ``at_once`` bytes, and their texts in UTF-8.

    A null is an empty text; a text longer than ``at_once`` is alone in its range.
    """
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(total):
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + at_once, side="right")))
        yield start, end, [v or b"" for v in texts[start:end].cast(pa.binary()).to_pylist()]
        start = end
