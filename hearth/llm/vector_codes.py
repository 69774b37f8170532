"""Compresses vectors into short codes with a product quantizer.

Vectors are cut into equal parts, and every part position has a codebook of entries.
A part's code is its nearest entry.  Components are whole numbers, so sums, means and
distances are exact and do not depend on the order of rows.

The codebooks are fitted by Lloyd's rounds on members that stay where they are.  The
members of an entry live with its owner, a bucket of a stored table named by position,
entry and salt.  In each round the owners take in what arrived, update the entry from
their members and compare these with the new codebook.  Only parts whose entry changed
are shuffled, to their new owner; the table is read bucket by bucket.  Vectors are
dealt to salts of bounded size, so an entry that holds most of them has many owners.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from hearth.session import work_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# What the members of an owner take at most, about.
OWNER_BYTES = 1 << 25
OWNER = ["position", "entry", "salt"]
MEMBERS = pa.schema([*((c, pa.int32()) for c in (*OWNER, "moves_to")), ("members", pa.binary())])
MEMBER_COLUMNS = "position int, entry int, salt int, moves_to int, members binary"


def usable_vectors(vectors: DataFrame, vector: str) -> DataFrame:
    """``vectors`` without rows whose vector is NULL or empty or holds NULL, NaN or
    infinite components."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & ~odd)


def largest_component(dimensions: int) -> int:
    """The whole number up to which squared distances of vectors fit 64 bits."""
    return 1 << (62 - dimensions.bit_length()) // 2 - 1


def whole_parts(vectors: pa.Array, parts: int) -> np.ndarray:
    """Vectors of one length as whole numbers, by vector, part and place in the part.
    The last part is filled up with zeros."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(vectors), -1)
    most = largest_component(rows.shape[1])
    whole = np.clip(np.floor(rows * SCALE), -most, most).astype(np.int64)
    return np.pad(whole, ((0, 0), (0, -whole.shape[1] % parts))).reshape(len(whole), parts, -1)


def nearest_entries(members: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each member, the first of equally near ones, and the
    squared distance."""
    most = max(np.abs(members).max(initial=0), np.abs(codebook).max(initial=0))
    # Whole numbers up to 2**53 are exact in floating point, where products are faster.
    kind = np.float64 if 4 * members.shape[1] * int(most) ** 2 < 1 << 53 else np.int64
    x, c = members.astype(kind), codebook.astype(kind)
    away = (c * c).sum(axis=1) - 2 * (x @ c.T)
    nearest = away.argmin(axis=1)
    return nearest, ((members - codebook[nearest]) ** 2).sum(axis=1)


def by_entry(owner: dict, members: np.ndarray, codebook: np.ndarray) -> Iterator[dict]:
    """Members in a row for each entry that they belong to.  ``owner`` names their
    present one; without an entry in it they begin with the one they belong to."""
    nearest, _ = nearest_entries(members, codebook)
    order = np.argsort(nearest, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1):
        to = int(nearest[rows[0]])
        yield {"entry": to, **owner, "moves_to": to, "members": members[rows].tobytes()}


def first_owners(vectors: DataFrame, codebooks: np.ndarray, salts: int) -> DataFrame:
    """All parts of ``vectors`` (an id and a vector) with their first owner."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                salt = zlib.crc32(str(batch.column(0)[0]).encode()) % salts
                parts = whole_parts(batch.column(1), len(codebooks))
                yield pa.RecordBatch.from_pylist(
                    [row for p, codebook in enumerate(codebooks)
                     for row in by_entry({"position": p, "salt": salt}, parts[:, p], codebook)],
                    MEMBERS)

    return vectors.mapInArrow(deal, MEMBER_COLUMNS)


def bucketed(members: DataFrame) -> str:
    """Store members by owner and return the table's name.  Reading them by owner
    takes no shuffle."""
    spark = members.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"members_{uuid.uuid4().hex[:12]}"
    (members.write.bucketBy(buckets, *OWNER).option("path", work_dir(spark, "llm"))
     .format("parquet").saveAsTable(name))
    return name


def present_owners(spark: SparkSession, table: str) -> PandasCogroupedOps:
    """The members of each owner that stay, and beside them those that arrive."""
    stay = spark.table(table).where("moves_to = entry")
    arrive = spark.table(table).where("moves_to <> entry").withColumn("entry", F.col("moves_to"))
    return stay.groupBy(*OWNER).cogroup(arrive.groupBy(*OWNER))


def held(stay: pa.Table, arrive: pa.Table, width: int) -> tuple[dict, np.ndarray]:
    """An owner and all its members."""
    rows = pa.concat_tables([stay.select(MEMBERS.names), arrive.select(MEMBERS.names)])
    owner = rows.select(OWNER).slice(0, 1).to_pylist()[0]
    return owner, np.frombuffer(b"".join(rows["members"].to_pylist()), np.int64).reshape(-1, width)


def updated_codebooks(owners: PandasCogroupedOps, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its members, rounded down; one without
    members stays."""
    width = codebooks.shape[2]

    def add_up(stay: pa.Table, arrive: pa.Table) -> pa.Table:
        owner, members = held(stay, arrive, width)
        return pa.table({"position": pa.array([owner["position"]], pa.int32()),
                         "entry": pa.array([owner["entry"]], pa.int32()), "n": [len(members)],
                         "sums": [members.sum(axis=0)]})

    sums = owners.applyInArrow(add_up, "position int, entry int, n long, sums array<long>")
    new = codebooks.copy()
    # One row for each entry of the codebooks.
    for position, entry, n, *total in sums.groupBy("position", "entry").agg(
            F.sum("n"), *(F.sum(F.col("sums")[i]) for i in range(width))).collect():
        new[position, entry] = [x // n for x in total]
    return new


def moved(owners: PandasCogroupedOps, codebooks: np.ndarray) -> DataFrame:
    """All members with their present owner and the entry that is nearest now."""
    width = codebooks.shape[2]

    def compare(stay: pa.Table, arrive: pa.Table) -> pa.Table:
        owner, members = held(stay, arrive, width)
        return pa.Table.from_pylist(list(by_entry(owner, members, codebooks[owner["position"]])),
                                    MEMBERS)

    return owners.applyInArrow(compare, MEMBER_COLUMNS)


class Codebooks(NamedTuple):
    """Entries by position, number and place in the part, for vectors of one length."""
    entries: np.ndarray
    dimensions: int


def fit_codebooks(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
                  parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for ``vectors``, of at most 256 entries.

    They start as the parts of the vectors with the smallest ids; there are fewer
    entries if there are fewer vectors.  Vectors that ``usable_vectors`` leaves out,
    or that are not as long as the first one, are not used.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors.select(F.col(id_column).alias("id"),
                                         F.col(vector).alias("vector")), "vector")
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(1).collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), 0)
    dimensions = len(first[0].vector)
    rows = rows.where(F.size("vector") == dimensions)
    first = rows.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    codebooks = whole_parts(pa.array([r.vector for r in first]), parts).swapaxes(0, 1)
    salts = 1 + rows.count() * codebooks.shape[2] * 8 // OWNER_BYTES
    owners = first_owners(rows, codebooks, salts).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), *OWNER)
    for left in reversed(range(rounds)):
        table = bucketed(owners)
        codebooks = updated_codebooks(present_owners(spark, table), codebooks)
        if left:
            owners = moved(present_owners(spark, table), codebooks)
    return Codebooks(codebooks, dimensions)


def encode(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``code`` (binary, a byte for each part: its nearest entry) and
    ``error`` (long, the squared distance to these entries).

    Vectors that ``usable_vectors`` leaves out or of another length than the
    codebooks' are dropped.  Components are rounded down to 1/256, and those too
    large for exact distances count as the largest that is not.
    """
    books = codebooks.entries

    @F.arrow_udf("struct<code:binary,error:bigint>")
    def coded(rows: pa.Array) -> pa.Array:
        members = whole_parts(rows, len(books))
        found = [nearest_entries(members[:, p], book) for p, book in enumerate(books)]
        codes = np.stack([nearest for nearest, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([c.tobytes() for c in codes], pa.binary()),
             pa.array(sum(distance for _, distance in found), pa.int64())], ["code", "error"])

    if not books.size:
        return vectors.where("false").withColumns(
            {"code": F.lit(None).cast("binary"), "error": F.lit(None).cast("long")})
    fits = usable_vectors(vectors, vector).where(
        F.size(vector) == codebooks.dimensions)
    return fits.withColumn("_coded", coded(vector)).withColumns(
        {"code": F.col("_coded.code"), "error": F.col("_coded.error")}).drop("_coded")
