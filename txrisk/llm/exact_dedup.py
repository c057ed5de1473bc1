"""Exact deduplication by skew-safe combining, in DataFrame functions only.

Copies are combined three times: inside the task that reads them, in salted groups of their digest,
and across the winners of those groups. The whole text is part of the key each time, so a digest
never decides alone that two texts are equal. However often a text repeats, its copies are spread
over ``salts`` groups, and the last step sees at most ``salts`` rows of it. The outcome returns to
the rows by digest and salt as well, so the copies of one text never meet under one key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.sql import quote_identifier
from txrisk.runtime import materialize

DEFAULT_NUM_SALTS = 64

# A group notes the salts of its rows as the bits of one bigint; further salts share these lanes.
_NUM_SALT_BUCKETS = 64
_SALT_BUCKET_SQL = f"int(salt % {_NUM_SALT_BUCKETS})"

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the SHA-256 of a text's UTF-8 bytes in lower-case hexadecimal."""
    return F.sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, salts: int = DEFAULT_NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Give each row its ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and text ``digest``.

    Texts are equal only if they are identical, and a null text is the empty one. Of equal texts,
    the largest ``doc_id`` stays; a null id loses to any other. Repeated rows each count in
    ``group_size`` and get the same answer. An empty table gives an empty result.
    """
    rows = _add_digest_and_salt(docs, salts, digest)
    groups = _aggregate_duplicate_groups(rows, F.col("doc_id"), F.max).select(
        "digest", F.col("winner").alias("keep_id"), "group_size", "lanes"
    )
    texts_of_digest = F.count("*").over(Window.partitionBy("digest"))
    groups = materialize(groups.withColumn("collides", texts_of_digest > 1))

    # Where combining found one text under a digest, the digest is proven to name that text.
    used = (
        f"filter(sequence(0, {_NUM_SALT_BUCKETS - 1}), lane -> getbit(lanes, lane) = 1)"
    )
    answers = groups.where("NOT collides").withColumn("lane", F.explode(F.expr(used)))
    members = rows.selectExpr("doc_id", "digest", f"{_SALT_BUCKET_SQL} AS lane")
    members = members.join(answers, ["digest", "lane"])
    collisions = groups.where("collides")
    if not collisions.isEmpty():
        members = members.unionByName(
            _resolve_hash_collisions(rows, collisions), allowMissingColumns=True
        )
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", kept.alias("kept"), "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = DEFAULT_NUM_SALTS, digest: DigestFunction = sha256
) -> DataFrame:
    """Keep, with all its columns, the one row of each text that has the largest ``doc_id``.

    Null and empty texts are one text. Of rows with the same id and text, the one whose other
    columns sort last as text stays.
    """
    others = [name for name in docs.columns if name != "text"]
    payload = F.struct(
        F.struct(*map(quote_identifier, others)).alias("row"),
        F.isnull("text").alias("null"),
    )

    def latest(candidate: Column) -> Column:
        return F.max_by(
            candidate, F.struct(candidate["row"]["doc_id"], candidate.cast("string"))
        )

    rows = _add_digest_and_salt(docs, salts, digest, payload.alias("payload"))
    columns = {name: F.col("winner.row")[name] for name in others}
    columns["text"] = F.when(~F.col("winner.null"), F.col("text"))
    winners = _aggregate_duplicate_groups(rows, F.col("payload"), latest)
    return winners.select(*(columns[name].alias(name) for name in docs.columns))


def _add_digest_and_salt(
    docs: DataFrame, salts: int, digest: DigestFunction, *more: Column
) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts))
    return docs.select(
        "doc_id",
        digest(text).alias("digest"),
        salt.alias("salt"),
        text.alias("text"),
        *more,
    )


def _aggregate_duplicate_groups(
    rows: DataFrame, candidate: Column, best: Callable[[Column], Column]
) -> DataFrame:
    """Reduce rows to a ``winner``, ``group_size`` and the bits of the used ``lanes`` per text.

    The local step is the partial half of the first aggregation, which runs before its shuffle.
    """
    salt_winners = rows.groupBy("digest", "salt", "text").agg(
        best(candidate).alias("winner"), F.count("*").alias("copies")
    )
    return salt_winners.groupBy("digest", "text").agg(
        best(F.col("winner")).alias("winner"),
        F.sum("copies").alias("group_size"),
        F.expr(f"bit_or(shiftleft(1L, {_SALT_BUCKET_SQL}))").alias("lanes"),
    )


def _resolve_hash_collisions(rows: DataFrame, collisions: DataFrame) -> DataFrame:
    """Match rows to their groups by content, for the digests that several texts share."""
    rows = rows.join(collisions, "digest", "left_semi")
    groups = _aggregate_duplicate_groups(
        rows, F.col("doc_id"), F.max
    ).withColumnRenamed("winner", "keep_id")
    return rows.join(groups, ["digest", "text"]).select(
        "doc_id", "digest", "keep_id", "group_size"
    )
