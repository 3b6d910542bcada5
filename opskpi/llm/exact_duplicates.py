"""Exact duplicates through a cuckoo-filter index of live text digests.

Every text is reduced to its SHA-256 digest. Digests are combined where they
are read, so a text with a billion copies reaches its shard as one row per
scan task, and are then spread over 65,536 shards by their first two bytes.
Each shard owns a :class:`CuckooIndex`: the filter answers most look-ups for
new digests without touching the stored keys, hits are verified against the
keys of their bucket, and a filter that overflows is rebuilt at twice the size
from the stored keys. Digests can be deleted again, which is how withdrawn
texts leave the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.llm.storage import without, written

SLOTS = 4
MAX_KICKS = 200
#: Digests a scan task combines before it passes them on.
COMBINE_KEYS = 100_000


class CuckooIndex:
    """Live digests with a payload each: ``find``, ``insert``, ``delete``."""

    def __init__(self, buckets: int = 4):
        self.mask = buckets - 1
        self.cells: list[list[int]] = [[] for _ in range(buckets)]
        self.keys: dict[int, dict[bytes, list]] = {}

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[2:4], "big")
        first = int.from_bytes(digest[4:12], "big") & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ ((mark + 1) * 0x5BD1E995)) & self.mask

    def find(self, digest: bytes) -> list | None:
        """The payload of a live digest, verified against the stored keys."""
        mark, a, b = self._places(digest)
        if mark not in self.cells[a] and mark not in self.cells[b]:
            return None
        return self.keys.get(mark, {}).get(digest)

    def insert(self, digest: bytes, payload: list) -> None:
        """Add a digest that :meth:`find` did not return."""
        self.keys.setdefault(int.from_bytes(digest[2:4], "big"), {})[digest] = payload
        if not self._place(digest):
            self._grow()

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False when it was not live."""
        if self.find(digest) is None:
            return False
        mark, a, b = self._places(digest)
        self.cells[a if mark in self.cells[a] else b].remove(mark)
        del self.keys[mark][digest]
        return True

    def _place(self, digest: bytes) -> bool:
        mark, a, b = self._places(digest)
        for bucket in (a, b):
            if len(self.cells[bucket]) < SLOTS:
                self.cells[bucket].append(mark)
                return True
        bucket = b
        for kick in range(MAX_KICKS):
            cell = self.cells[bucket]
            mark, cell[kick % SLOTS] = cell[kick % SLOTS], mark
            bucket = self._other(bucket, mark)
            if len(self.cells[bucket]) < SLOTS:
                self.cells[bucket].append(mark)
                return True
        return False

    def _grow(self) -> None:
        stored = [digest for held in self.keys.values() for digest in held]
        size = self.mask + 1
        while True:
            size *= 2
            self.mask, self.cells = size - 1, [[] for _ in range(size)]
            if all(self._place(digest) for digest in stored):
                return


def _combined(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per digest and scan task: largest id and number of rows."""
    seen: dict[bytes, list] = {}

    def flush():
        rows = [(int.from_bytes(d[:2], "big"), d, *v) for d, v in seen.items()]
        seen.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for digest, key, forget in zip(*(c.to_pylist() for c in batch.columns)):
            held = seen.setdefault(digest, [None, 0, False])
            held[2] |= forget
            if not forget:
                held[1] += 1
                if key is not None and (held[0] is None or key > held[0]):
                    held[0] = key
        if len(seen) >= COMBINE_KEYS:
            yield flush()
    if seen:
        yield flush()


def _indexed(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Run one index per shard over rows sorted by shard, deletions last."""
    shard, index = None, CuckooIndex()

    def live():
        rows = [(d, *v) for held in index.keys.values() for d, v in held.items()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    for batch in batches:
        for at, digest, key, copies, forget in zip(*(c.to_pylist() for c in batch.columns)):
            if at != shard:
                yield from live()
                shard, index = at, CuckooIndex()
            if forget:
                index.delete(digest)
            elif (held := index.find(digest)) is None:
                index.insert(digest, [key, copies])
            else:
                held[1] += copies
                if key is not None and (held[0] is None or key > held[0]):
                    held[0] = key
    yield from live()


def exact_duplicates(
    docs: DataFrame, forgotten: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>``, ``keep_id`` (largest id
    among equal texts), ``group_size``, ``kept`` and ``text_sha256``.

    ``forgotten`` holds texts (column ``text_col``) whose digests are deleted
    from the index: their documents get no ``keep_id``, size 0 and are not
    kept. A NULL text counts as empty. A NULL id is smaller than any other;
    rows that repeat both text and id are all marked as kept. Other columns
    are ignored.
    """
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    hashed = written(docs.select(F.col(id_col).alias("_id"), digest.alias("text_sha256")), "text-digests")
    key_type = hashed.schema["_id"].dataType
    changes = hashed.select(F.unhex("text_sha256").alias("digest"), "_id", F.lit(False).alias("forget"))
    if forgotten is not None:
        gone = forgotten.select(F.unhex(digest), F.lit(None).cast(key_type), F.lit(True))
        changes = changes.unionAll(gone)

    parts = T.StructType().add("shard", "integer").add("digest", "binary").add("keep_id", key_type)
    parts = parts.add("group_size", "long").add("forget", "boolean")
    groups = T.StructType().add("digest", "binary").add("keep_id", key_type).add("group_size", "long")
    arrow_parts, arrow_groups = _arrow(parts), _arrow(groups)
    combined = changes.mapInArrow(lambda b: _combined(b, arrow_parts), parts)
    # A digest that is both present and forgotten is inserted, then deleted.
    events = combined.where("group_size > 0").withColumn("forget", F.lit(False)).unionAll(
        combined.where("forget").withColumn("group_size", F.lit(0).cast("long"))
    ) if forgotten is not None else combined
    live = (
        events.repartition("shard")
        .sortWithinPartitions("shard", "forget")
        .mapInArrow(lambda b: _indexed(b, arrow_groups), groups)
        .select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")
    )
    out = hashed.join(live, "text_sha256", "left")
    known = F.col("group_size").isNotNull()
    return out.select(
        F.col("_id").alias(id_col),
        "keep_id",
        F.coalesce("group_size", F.lit(0).cast("long")).alias("group_size"),
        (known & F.col("_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row per distinct text: the one with the largest id.
    Of rows that repeat both text and id one stays (any, if their other
    columns differ)."""
    found = written(exact_duplicates(docs, id_col=id_col, text_col=text_col), "exact-duplicates")
    repeated = found.where("kept").groupBy(id_col, "text_sha256").count().where("count > 1")
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)
    marked = docs.withColumn("_sha", digest)
    name = {"text_sha256": "_sha"}
    gone = found.where("not kept").select(id_col, "text_sha256").unionAll(repeated.select(id_col, "text_sha256"))
    single = without(marked, gone.withColumnsRenamed(name), [id_col, "_sha"])
    again = marked.alias("d").join(
        repeated.withColumnsRenamed(name | {id_col: "_id"}).alias("r"),
        F.col(f"d.{id_col}").eqNullSafe(F.col("r._id")) & (F.col("d._sha") == F.col("r._sha")),
        "left_semi",
    )
    return single.unionByName(again.dropDuplicates([id_col, "_sha"])).drop("_sha")
