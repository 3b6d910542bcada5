"""Near duplicates: an exact Jaccard join of word shingles, by grouped prefixes.

Two texts are linked when the Jaccard similarity of their shingle sets is at
least the threshold. Sets are sorted by one global order, the rarest shingles
first; linked sets then share a shingle among their first ``(1 - t) * n + 1``,
their prefix. Texts with the same size and prefix form one group, and only
groups are joined on prefix shingles:

1. A fixed-size table of counters over all texts says which shingles are
   common. It only shapes the order, so its collisions cost speed, not results.
2. Every text is reduced to its size, prefix, group and a parity
   sketch; equal sets become one class.
3. Of the groups that share a prefix shingle each is paired with the most
   central one, which is linear in the rows, and the pairs are verified on the
   whole sets.
4. Where classes with a common prefix shingle are still in different
   components, all of their pairs are considered, members of one group
   included. Pairs that sizes, positions or sketches rule out are dropped in
   the join condition; the others are verified.

Only pairs that could join two components are ever formed, so large groups of
copies cost no square of their size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opskpi.llm.components import components
from opskpi.llm.storage import broadcast_if_small, sliced, without, written
from opskpi.llm.wordhash import mix, shingle_sets

COUNTERS = 1 << 20
SLICES = 64
#: Counters are added up in two steps, of at most this many partial tables in the first.
FAN_IN = 64
#: Longs of a parity sketch: the one that travels with every shingle, and the one that settles most pairs.
SKETCH, WIDE = 8, 64
#: Group numbers leave room for a position in a long. Groups that collide are treated as one with several classes.
GROUPS = 1 << 44
#: More 32-bit hashes than this don't collide within two texts.
COLLISIONS = 4


def _counted(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Counters of all shingles of a scan task, in slices."""
    counts = np.zeros(COUNTERS, dtype=np.int64)
    for batch in sliced(batches):
        for group in _chunks(shingle_sets(batch.column(0).to_pylist(), size)):
            counts += np.bincount((group >> np.uint64(44)).astype(np.int64), minlength=COUNTERS)
    part = int.from_bytes(np.random.default_rng().bytes(4), "little")
    cells = np.minimum(counts, 2**32 - 1).astype(np.uint32).reshape(SLICES, -1)
    yield pa.RecordBatch.from_pydict(
        {
            "slice": pa.array(range(SLICES), pa.int32()),
            "part": pa.array([part % FAN_IN] * SLICES, pa.int32()),
            "counts": pa.array([x.tobytes() for x in cells], pa.binary()),
        }
    )


def _chunks(sets: Iterator[np.ndarray], least: int = 1 << 18) -> Iterator[np.ndarray]:
    held, n = [], 0
    for s in sets:
        held.append(s)
        n += len(s)
        if n >= least:
            yield np.concatenate(held)
            held, n = [], 0
    if held:
        yield np.concatenate(held)


def _added(key: tuple, table: pa.Table) -> pa.Table:
    total = np.zeros(COUNTERS // SLICES, dtype=np.uint64)
    for cells in table.column("counts").to_pylist():
        total += np.frombuffer(cells, dtype=np.uint32)
    cells = np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes()
    part = key[1].as_py() if len(key) > 1 else 0
    return pa.table([[key[0].as_py()], [part], [cells]], schema=table.schema)


def shingle_ranks(texts: DataFrame, size: int) -> np.ndarray:
    """One byte per counter: 0 for shingles no more common than average,
    then one more for each doubling. 1 MB, whatever the size of ``texts``."""
    schema = "slice int, part int, counts binary"
    counts = texts.mapInArrow(lambda b: _counted(b, size), schema)
    for keys in (["slice", "part"], ["slice"]):
        counts = counts.groupBy(*keys).applyInArrow(_added, schema)
    total = np.zeros((SLICES, COUNTERS // SLICES), dtype=np.float64)
    for row in counts.toLocalIterator():
        total[row["slice"]] = np.frombuffer(row["counts"], dtype=np.uint32)
    total = total.ravel()
    return np.floor(np.log2(np.maximum(total / max(total.mean(), 1.0), 1.0))).astype(np.uint8)


def _signed(batches: Iterator[pa.RecordBatch], size: int, percent: int, ranks, schema: pa.Schema):
    """Size, set and group hashes, parity sketch and prefix of every text."""
    ranks = ranks.value
    for batch in sliced(batches):
        rows = []
        for s in shingle_sets(batch.column(1).to_pylist(), size):
            n = len(s)
            order = np.argsort(ranks[(s >> np.uint64(44)).astype(np.int64)], kind="stable")
            prefix = s[order[: n - -(-percent * n // 100) + 1]] if n else s
            a, b = int(mix(s).sum()), int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum())
            group = int(mix(mix(prefix) + np.uint64(n)).sum()) % GROUPS
            bits = np.bincount((s & np.uint64(64 * WIDE - 1)).astype(np.int64), minlength=64 * WIDE) & 1
            wide = np.packbits(bits.astype(np.uint8)).view(np.int64)
            sketch = np.bitwise_xor.reduce(wide.reshape(-1, SKETCH))
            hashes = np.array([a, b, group], dtype=np.uint64).view(np.int64)
            rows.append((n, *hashes, sketch, wide, prefix.view(np.int64)))
        columns = [batch.column(0), *(pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:]))]
        if rows:
            yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _hashed(batches: Iterator[pa.RecordBatch], size: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Whole shingle sets, as the numbers that fit the schema."""
    short = pa.types.is_int32(schema[1].type.value_type)
    for batch in sliced(batches):
        sets = shingle_sets(batch.column(1).to_pylist(), size)
        sets = [(s >> np.uint64(32)).astype(np.uint32).view(np.int32) if short else s.view(np.int64) for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, schema[1].type)], schema=schema)


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per row of ``docs``: ``<id_col>``, ``n_shingles`` and
    ``component_id``, the smallest id reachable over links.

    Texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``size``-word shingles. A text of fewer words is one shingle; one
    without words (NULL too) is linked with nothing. An id that repeats with
    different texts counts as one document with both. Rows without an id get
    no component. Other columns are ignored. Ids must be sortable.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    ranks = spark.sparkContext.broadcast(shingle_ranks(texts.select("text"), size))
    schema = T.StructType([texts.schema["id"]]).add("n", "long").add("h1", "long").add("h2", "long").add("grp", "long")
    schema = schema.add("sketch", T.ArrayType(T.LongType())).add("wide", T.ArrayType(T.LongType())).add("prefix", T.ArrayType(T.LongType()))
    arrow = to_arrow_schema(schema)
    signed = written(
        texts.mapInArrow(lambda b: _signed(b, size, percent, ranks, arrow), schema), "shingle-prefixes"
    )

    sets = written(
        signed.where("n > 0 and id is not null")
        .groupBy("h1", "h2", "n", "grp")
        .agg(F.min("id").alias("cls"), F.any_value("sketch").alias("sketch"), F.any_value("wide").alias("wide")),
        "shingle-classes",
    )
    classes = sets.drop("h1", "h2", "wide")
    posts = signed.where("id is not null").select("grp", F.posexplode("prefix").alias("pos", "token"))
    # The text with the fewest rare shingles before a common one is the closest to what its copies share.
    place = F.col("pos").cast("long") * GROUPS + F.col("grp")
    shared = posts.groupBy("token").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    shared = shared.select("token", (F.col("first") % GROUPS).alias("centre"))
    # A group of several classes meets itself on any of its shingles.
    mixed = classes.groupBy("grp").agg(F.min("cls").alias("lead"), F.max("cls").alias("end"))
    posts = written(posts.join(shared, "token").distinct(), "shared-shingles")

    def compared(pairs: DataFrame, number: T.DataType) -> DataFrame:
        """Pairs ``(a, b)`` with ``margin``, by which they reach the
        threshold (negative if they don't); sets are sent as ``number``."""
        ids = written(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "pair-members")
        hashed = T.StructType([texts.schema["id"]]).add("tokens", T.ArrayType(number))
        arrow_hashed = to_arrow_schema(hashed)
        tokens = texts.join(broadcast_if_small(ids), "id", "left_semi").mapInArrow(
            lambda b: _hashed(b, size, arrow_hashed), hashed
        )
        both = pairs.join(tokens.withColumnsRenamed({"id": "a", "tokens": "x"}), "a").join(
            tokens.withColumnsRenamed({"id": "b", "tokens": "y"}), "b"
        )
        both = both.withColumn("common", F.size(F.array_intersect("x", "y"))).where("common > 0")
        common = F.col("common")
        return both.select("a", "b", ((100 + percent) * common - percent * (F.size("x") + F.size("y"))).alias("margin"))

    def verified(pairs: DataFrame) -> DataFrame:
        """The pairs whose sets reach the threshold. Hashes of 32 bits settle
        all but the close cases, at half the traffic; a few may collide, so
        close cases are counted again with 64 bits."""
        rough = written(compared(pairs, T.IntegerType()), "compared-pairs")
        close = F.abs("margin") <= COLLISIONS * (100 + percent)
        exact = compared(rough.where(close).select("a", "b"), T.LongType())
        return rough.where(~close).unionAll(exact).where("margin >= 0").select("a", "b").distinct()

    def plausible(pairs: DataFrame) -> DataFrame:
        """The pairs that their wide sketches allow, stored."""
        for side in ("a", "b"):
            own = sets.select(F.col("cls").alias(side), F.col("n").alias(f"n_{side}"), F.col("wide").alias(f"w_{side}"))
            pairs = pairs.join(own, side)
        differ = F.zip_with("w_a", "w_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        odd = F.aggregate(differ, F.lit(0), lambda total, bits: total + bits)
        fits = (100 + percent) * odd <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
        return written(pairs.where(fits).select("a", "b").distinct(), "plausible-pairs")

    def possible(a: str, b: str) -> Column:
        """False only if sizes or sketches show that a pair is too different.
        The sets may differ in ``(100 - p) / (100 + p)`` of both sizes."""
        differ = F.abs(F.col(f"{a}.n") - F.col(f"{b}.n"))
        x, y = F.col(f"{a}.sketch"), F.col(f"{b}.sketch")
        odd = sum((F.bit_count(x[i].bitwiseXOR(y[i])) for i in range(SKETCH)), F.lit(0))
        return (100 + percent) * F.greatest(differ, odd) <= (100 - percent) * (F.col(f"{a}.n") + F.col(f"{b}.n"))

    first = mixed.select("grp", "lead")
    ends = posts.select("grp", F.col("centre").alias("other")).where("grp <> other").distinct()
    stars = (
        ends.join(first, "grp")
        .join(first.withColumnsRenamed({"grp": "other", "lead": "to"}), "other")
        .select(F.least("lead", "to").alias("a"), F.greatest("lead", "to").alias("b"))
        .unionAll(classes.join(first, "grp").select(F.col("lead").alias("a"), F.col("cls").alias("b")))
        .where("a <> b")
        .distinct()
    )
    stars = (
        stars.join(classes.alias("l"), F.col("a") == F.col("l.cls"))
        .join(classes.alias("r"), F.col("b") == F.col("r.cls"))
        .where(possible("l", "r"))
        .select("a", "b")
        .distinct()
    )
    links = written(verified(plausible(stars)), "star-links")
    joined = written(components(links), "star-components")

    placed = classes.join(joined.withColumnsRenamed({"node": "cls"}), "cls", "left").withColumn(
        "component", F.coalesce("component", "cls")
    )
    inside = mixed.where("lead < end").select(
        "grp", F.lit(0).alias("pos"), F.xxhash64("grp").alias("token"), F.lit(None).cast("long").alias("before")
    )
    before = posts.select("grp", (F.col("pos") + 1).alias("pos"), F.col("token").alias("before"))
    open_posts = posts.select("grp", "pos", "token").join(before, ["grp", "pos"], "left")
    open_posts = open_posts.select("grp", "pos", "token", "before").unionAll(inside).join(placed, "grp")
    open_tokens = open_posts.groupBy("token").agg(F.min("component").alias("c0"), F.max("component").alias("c1"))
    rest = written(open_posts.join(open_tokens.where("c0 < c1").select("token"), "token"), "open-shingles")
    # Before the first common shingle nothing is shared, so positions add up.
    apart = F.col("l.pos") + F.col("r.pos") + F.abs(
        (F.col("l.n") - F.col("l.pos")) - (F.col("r.n") - F.col("r.pos"))
    )
    across = (
        rest.alias("l")
        .join(
            rest.alias("r"),
            (F.col("l.token") == F.col("r.token"))
            & (F.col("l.cls") < F.col("r.cls"))
            & (F.col("l.component") != F.col("r.component"))
            # Of common shingles in a row, the first one is enough to find the pair.
            & F.coalesce(F.col("l.before") != F.col("r.before"), F.lit(True))
            & ((100 + percent) * apart <= (100 - percent) * (F.col("l.n") + F.col("r.n")))
            & possible("l", "r"),
        )
        .select(F.col("l.cls").alias("a"), F.col("r.cls").alias("b"))
        .distinct()
    )
    more = verified(plausible(across))
    found = components(links.unionAll(more))

    members = signed.select("id", "n", "h1", "h2").join(
        sets.select("h1", "h2", "n", "cls"), ["h1", "h2", "n"], "left"
    )
    return members.join(found, F.col("cls") == F.col("node"), "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "cls", "id")).alias("component_id"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component, the one with the
    smallest id; all columns stay. Rows without an id stay."""
    found = near_duplicates(docs, id_col, text_col)
    gone = found.where(F.col("component_id") < F.col(id_col)).select(id_col).distinct()
    return without(docs, broadcast_if_small(written(gone, "near-duplicates")), [id_col])
