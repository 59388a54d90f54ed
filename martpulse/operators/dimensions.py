"""Dimension tables kept current from a snapshot and the change feed.

Each dimension starts from its copy of the shop database. The feed's row
images for that table (``ODS_<TABLE>`` rows) are applied in order of commit
time and then arrival sequence: an image replaces the row with the same key
or adds one. Deletes also upsert by default, so facts that still name a
deleted row keep finding it; ``remove_deleted=True`` drops such rows.

The latest image per key is one aggregation (``max_by`` over the order key),
which Spark combines map-side, so repeated images of one key never meet in
a single task whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martpulse.functions import json as J
from martpulse.operators.feed import FEED_CTES, ods_topic
from martpulse.operators.lookup import lookup


@dataclass(frozen=True)
class Dimension:
    """How one dimension table is keyed and read from row images."""

    table: str  # source table name, also names the feed topic
    key: str  # key column of the snapshot and of the images
    fields: tuple[tuple[str, str], ...]  # (column, kind) read from images
    output_key: str = "id"

    @property
    def topic(self) -> str:
        return ods_topic(self.table)

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]


PROVINCE = Dimension(
    "base_province", "id", (("name", "text"), ("area_code", "text"), ("iso_code", "text"), ("iso_3166_2", "text"))
)
TRADEMARK = Dimension("base_trademark", "tm_id", (("tm_name", "text"),))
CATEGORY3 = Dimension("base_category3", "id", (("name", "text"), ("category2_id", "integer")))
SPU = Dimension("spu_info", "id", (("spu_name", "text"),))
USER = Dimension("user_info", "id", (("user_level", "text"), ("birthday", "date"), ("gender", "text")))
SKU = Dimension(
    "sku_info",
    "id",
    (
        ("spu_id", "integer"),
        ("price", "money"),
        ("sku_name", "text"),
        ("tm_id", "integer"),
        ("category3_id", "integer"),
        ("create_time", "time"),
    ),
)

DIMENSIONS = {d.table: d for d in (PROVINCE, TRADEMARK, CATEGORY3, SPU, USER, SKU)}


def _date(v, path):
    return F.try_to_date(J.text(v, path), "yyyy-MM-dd")


_READERS = {"integer": J.integer, "text": J.text, "money": J.money, "time": J.utc_time, "date": _date}


def dimension_images(ods: DataFrame, dim: Dimension) -> DataFrame:
    """The feed's images of ``dim`` as typed rows with ``op_type, commit_time, seq``."""
    v = F.col("_data")
    cols = [J.integer(v, f"$.{dim.key}").alias(dim.key)]
    cols += [_READERS[kind](v, f"$.{name}").alias(name) for name, kind in dim.fields]
    return ods.where(F.col("topic") == dim.topic).select(*cols, "op_type", "commit_time", "seq")


def latest_images(images: DataFrame, dim: Dimension) -> DataFrame:
    """The last of the images of each key, with the same columns; all that ``apply_changes`` needs of them."""
    last = F.max_by(F.struct(*dim.columns, "op_type", "commit_time", "seq"), F.struct("commit_time", "seq"))
    return images.where(F.col(dim.key).isNotNull()).groupBy(dim.key).agg(last.alias("r")).select(dim.key, "r.*")


def apply_changes(snapshot: DataFrame, images: DataFrame, dim: Dimension, remove_deleted: bool = False) -> DataFrame:
    """The current table: the latest of snapshot row and images per key.

    Snapshot rows order before every image; images order by
    ``(commit_time, seq)``. Output columns are ``dim.output_key`` and the
    image fields.
    """
    order_none = F.lit(None).cast("timestamp")
    base = snapshot.select(
        F.col(dim.key).cast("bigint").alias(dim.key),
        *[F.col(c) for c in dim.columns],
        F.lit(None).cast("string").alias("op_type"),
        F.struct(F.lit(0).alias("src"), order_none.alias("t"), F.lit(None).cast("bigint").alias("s")).alias("_order"),
    )
    changes = images.select(
        dim.key,
        *dim.columns,
        "op_type",
        F.struct(F.lit(1).alias("src"), F.col("commit_time").alias("t"), F.col("seq").alias("s")).alias("_order"),
    )
    latest = (
        base.unionByName(changes)
        .where(F.col(dim.key).isNotNull())
        .groupBy(dim.key)
        .agg(F.max_by(F.struct(*dim.columns, "op_type"), "_order").alias("r"))
        .select(F.col(dim.key).alias(dim.output_key), "r.*")
    )
    if remove_deleted:
        latest = latest.where(F.coalesce(F.col("op_type") != "delete", F.lit(True)))
    return latest.drop("op_type")


SKU_VERSION = ("spu_id", "price", "sku_name", "tm_id", "category3_id")


def sku_history(sku_info: DataFrame, images: DataFrame) -> DataFrame:
    """Every version of each SKU with its period of validity, ``valid_from`` up to ``valid_to``.

    The table's row is the first version, valid since ever (null). Images count
    in order of commit time; one that changes nothing adds no version. Copies
    and images of the same second are combined before versions are put in order.
    """
    row = F.struct(*SKU_VERSION)
    first = sku_info.select("id", row.alias("row"), F.lit(0).alias("source"), F.lit(None).cast("timestamp").alias("valid_from"))
    later = (
        images.where(F.col("id").isNotNull()).groupBy("id", F.col("commit_time").alias("valid_from"))
        .agg(F.max_by(row, "seq").alias("row")).select("id", "row", F.lit(1).alias("source"), "valid_from")
    )
    by_time = Window.partitionBy("id").orderBy("source", "valid_from")
    changed = first.unionByName(later).withColumn("_before", F.lag("row").over(by_time)).where(~F.col("row").eqNullSafe(F.col("_before")))
    return changed.withColumn("valid_to", F.lead("valid_from").over(by_time)).select("id", "row.*", "valid_from", "valid_to")


# Age group and gender labels of the user dimension, as the dashboard shows them:
# "20 and under", "21 to 30", "over 30"; "male", "female".
AGE_GROUP_YOUNG = "20岁及以下"
AGE_GROUP_MIDDLE = "21岁到30岁"
AGE_GROUP_OLD = "30岁以上"
GENDER_MALE = "男"
GENDER_FEMALE = "女"

DEFAULT_AS_OF = "2024-06-01"


def age_group(birthday, as_of: str = DEFAULT_AS_OF):
    """Whole days to ``as_of`` divided by 365, rounded down, then banded.

    Below 20 is the young group and above 30 the old one; 20 itself falls in
    the middle band. Future birthdays give negative ages (young group).
    """
    age = F.floor(F.datediff(F.lit(as_of).cast("date"), birthday) / F.lit(365))
    return (
        F.when(birthday.isNull(), F.lit(None).cast("string"))
        .when(age < 20, F.lit(AGE_GROUP_YOUNG))
        .when(age > 30, F.lit(AGE_GROUP_OLD))
        .otherwise(F.lit(AGE_GROUP_MIDDLE))
    )


def gender_name(gender):
    """'M' exactly is male; anything else, null and empty included, is female."""
    return F.when(F.coalesce(gender == "M", F.lit(False)), F.lit(GENDER_MALE)).otherwise(F.lit(GENDER_FEMALE))


def with_user_labels(users: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return users.withColumn("age_group", age_group(F.col("birthday"), as_of)).withColumn(
        "gender_name", gender_name(F.col("gender"))
    )


def sku_with_names(skus: DataFrame, category3: DataFrame, spu: DataFrame, trademark: DataFrame) -> DataFrame:
    """SKUs with the names of their category, product family and brand (null when missing).

    The three parents are small fixed-size tables; Spark broadcasts them when
    their measured size is under the broadcast threshold and shuffles otherwise.
    """
    c3 = category3.select(F.col("id").alias("category3_id"), F.col("name").alias("category3_name"))
    sp = spu.select(F.col("id").alias("spu_id"), "spu_name")
    tm = trademark.select(F.col("id").alias("tm_id"), "tm_name")
    return lookup(lookup(lookup(skus, c3, "category3_id"), sp, "spu_id"), tm, "tm_id")


SKU_COLUMNS = (
    "id", "spu_id", "price", "sku_name", "tm_id", "category3_id", "create_time",
    "category3_name", "spu_name", "tm_name",
)


def user_age_group_counts(dim_user: DataFrame) -> DataFrame:
    return dim_user.groupBy("age_group", "gender_name").agg(F.count(F.lit(1)).alias("users"))


def missing_dimension_keys(
    order_info: DataFrame, order_detail: DataFrame, province: DataFrame, users: DataFrame,
    skus: DataFrame, category3: DataFrame,
) -> DataFrame:
    """For each of four references, the rows naming a missing dimension key and the distinct keys."""

    def misses(name: str, facts: DataFrame, ref: str, dim: DataFrame, key: str = "id") -> DataFrame:
        keys = dim.select(F.col(key).alias("_k"))
        per_key = facts.where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_k")).agg(F.count(F.lit(1)).alias("n"))
        missing = per_key.join(keys, "_k", "left_anti")  # counted first, so a hot key is one row here
        return missing.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
        ).select(F.lit(name).alias("reference"), "rows", "distinct_keys")

    parts = [
        misses("order_info.province_id", order_info, "province_id", province),
        misses("order_info.user_id", order_info, "user_id", users),
        misses("order_detail.sku_id", order_detail, "sku_id", skus),
        misses("sku_info.category3_id", skus, "category3_id", category3),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect): the database copy plus the routed images of
# the feed (``ods`` of ``FEED_CTES``), latest per key by (commit time, sequence).
def _int_sql(path: str) -> str:
    return (f"CASE WHEN json_type(j, '{path}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'{path}' AS BIGINT) "
            f"WHEN json_type(j, '{path}') = 'VARCHAR' AND regexp_full_match(j->>'{path}', '[0-9]+') "
            f"THEN TRY_CAST(j->>'{path}' AS BIGINT) END")


_LATEST_SQL = """
SELECT {cols} FROM (
  SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY src DESC, ts DESC, seq DESC) AS rn
  FROM (SELECT {key}, {cols_no_key}, 0 AS src, NULL::BIGINT AS ts, NULL::BIGINT AS seq FROM {table}
        UNION ALL
        SELECT {image_key} AS {key}, {image_cols}, 1 AS src, TRY_CAST(j->>'$.ts' AS BIGINT) AS ts, seq
        FROM ods WHERE topic = '{topic}')
  WHERE {key} IS NOT NULL
) WHERE rn = 1
"""

# Current provinces.
DIM_PROVINCE_SQL = FEED_CTES + _LATEST_SQL.format(
    cols="id, name, area_code, iso_code, iso_3166_2", key="id", cols_no_key="name, area_code, iso_code, iso_3166_2",
    table="base_province", image_key=_int_sql("$.data.id"),
    image_cols="j->>'$.data.name', j->>'$.data.area_code', j->>'$.data.iso_code', j->>'$.data.iso_3166_2'",
    topic="ODS_BASE_PROVINCE",
)

# Current brands, keyed by brand id.
DIM_TRADEMARK_SQL = FEED_CTES + _LATEST_SQL.format(
    cols="tm_id AS id, tm_name", key="tm_id", cols_no_key="tm_name", table="base_trademark",
    image_key=_int_sql("$.data.tm_id"), image_cols="j->>'$.data.tm_name'", topic="ODS_BASE_TRADEMARK",
)

# Current leaf categories.
DIM_CATEGORY3_SQL = FEED_CTES + _LATEST_SQL.format(
    cols="id, name, category2_id", key="id", cols_no_key="name, category2_id", table="base_category3",
    image_key=_int_sql("$.data.id"), image_cols="j->>'$.data.name', " + _int_sql("$.data.category2_id"),
    topic="ODS_BASE_CATEGORY3",
)

# Current product families.
DIM_SPU_SQL = FEED_CTES + _LATEST_SQL.format(
    cols="id, spu_name", key="id", cols_no_key="spu_name", table="spu_info",
    image_key=_int_sql("$.data.id"), image_cols="j->>'$.data.spu_name'", topic="ODS_SPU_INFO",
)

# Fact rows whose dimension reference finds no row, for four references.
MISSING_DIMENSION_KEYS_SQL = """
SELECT 'order_info.province_id' AS reference, count(*) AS rows, count(DISTINCT province_id) AS distinct_keys
FROM order_info WHERE province_id IS NOT NULL AND province_id NOT IN (SELECT id FROM base_province)
UNION ALL
SELECT 'order_info.user_id', count(*), count(DISTINCT user_id)
FROM order_info WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM user_info)
UNION ALL
SELECT 'order_detail.sku_id', count(*), count(DISTINCT sku_id)
FROM order_detail WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT id FROM sku_info)
UNION ALL
SELECT 'sku_info.category3_id', count(*), count(DISTINCT category3_id)
FROM sku_info WHERE category3_id IS NOT NULL AND category3_id NOT IN (SELECT id FROM base_category3)
"""

# Current users with age group and gender label as of 2024-06-01.
DIM_USER_SQL = FEED_CTES + ", users AS (" + _LATEST_SQL.format(
    cols="id, user_level, birthday, gender", key="id", cols_no_key="user_level, birthday, gender",
    table="user_info", image_key=_int_sql("$.data.id"),
    image_cols="j->>'$.data.user_level', TRY_CAST(j->>'$.data.birthday' AS DATE), j->>'$.data.gender'",
    topic="ODS_USER_INFO",
) + """)
SELECT id, user_level, birthday, gender,
       CASE WHEN birthday IS NULL THEN NULL
            WHEN floor(datediff('day', birthday, DATE '2024-06-01') / 365.0) < 20 THEN '20岁及以下'
            WHEN floor(datediff('day', birthday, DATE '2024-06-01') / 365.0) > 30 THEN '30岁以上'
            ELSE '21岁到30岁' END AS age_group,
       CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name
FROM users
"""

# Current users per age group and gender label.
USER_AGE_GROUP_COUNTS_SQL = (
    "SELECT age_group, gender_name, count(*) AS users FROM (" + DIM_USER_SQL + ") GROUP BY age_group, gender_name"
)

# Every version of each SKU with its period of validity.
SKU_HISTORY_SQL = FEED_CTES + f""", images AS (
  SELECT {_int_sql('$.data.id')} AS id, {_int_sql('$.data.spu_id')} AS spu_id,
         TRY_CAST(j->>'$.data.price' AS DECIMAL(18,2)) AS price, j->>'$.data.sku_name' AS sku_name,
         {_int_sql('$.data.tm_id')} AS tm_id, {_int_sql('$.data.category3_id')} AS category3_id,
         make_timestamptz(TRY_CAST(j->>'$.ts' AS BIGINT) * 1000000) AS valid_from, seq
  FROM ods WHERE topic = 'ODS_SKU_INFO'
), rows AS (
  SELECT id, spu_id, price, sku_name, tm_id, category3_id, NULL AS valid_from FROM sku_info
  UNION ALL
  SELECT * EXCLUDE (seq, rn) FROM (SELECT *, row_number() OVER (PARTITION BY id, valid_from ORDER BY seq DESC) AS rn FROM images)
  WHERE rn = 1 AND id IS NOT NULL
), versions AS (
  SELECT * EXCLUDE (before) FROM (
    SELECT *, lag((spu_id, price, sku_name, tm_id, category3_id)::VARCHAR) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS before FROM rows)
  WHERE before IS DISTINCT FROM (spu_id, price, sku_name, tm_id, category3_id)::VARCHAR
)
SELECT *, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS valid_to FROM versions
"""
