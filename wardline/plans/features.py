"""Model inputs: feature selection, the exact stratified split, scaling,
one-hot encoding, the assembled feature vector and class weights.

The fitted preprocessing is a :class:`pyspark.ml.PipelineModel` made of a
``SQLTransformer`` (z-scores with the training mean and *population* deviation,
and one indicator per training category) and a ``VectorAssembler``. Both are
JVM stages, so scoring stays in whole-stage codegen and the model saves and
loads with MLlib's own writers.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.clinical import null_nan, parse_decimal, truncate_to_int
from wardline.operators.prefix import running_aggregate
from wardline.schema import CATEGORICAL_FEATURES, KEY, LABEL, NUMERIC_FEATURES


class MissingLabelError(ValueError):
    """The label column is not in the table."""


def fill_unknown(df: DataFrame, cols: Sequence[str] = ("marital_status",), value: str = "unknown") -> DataFrame:
    """Replace nulls in ``cols`` with ``value``; no other column is touched."""
    return df.fillna(value, subset=list(cols))


def select_features(
    df: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    label: str = LABEL,
    key: str = KEY,
) -> DataFrame:
    """Key, numeric block, categorical block and label, values unchanged."""
    if label not in df.columns:
        raise MissingLabelError(f"label column {label!r} is missing")
    return df.select(key, *numeric, *categorical, label)


def complete_rows(df: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Rows with every numeric feature present (numeric values are never imputed)."""
    return df.dropna(subset=list(numeric))


# ---- exact stratified split -----------------------------------------------

def split_quotas(n: int, positives: int, test_fraction: float = 0.25) -> dict[int, int]:
    """Test rows per class: ``ceil(test_fraction * n)`` shared by largest remainder.

    Exact rational arithmetic; on a tie of remainders the test part
    gets the further negative.
    """
    if n == 0:
        return {0: 0, 1: 0}
    frac = Fraction(str(test_fraction))
    test = math.ceil(frac * n)
    share = {1: Fraction(test * positives, n), 0: Fraction(test * (n - positives), n)}
    quota = {c: math.floor(v) for c, v in share.items()}
    if quota[0] + quota[1] < test:
        rem = {c: share[c] - quota[c] for c in share}
        quota[1 if rem[1] > rem[0] else 0] += 1
    return quota


def stratified_split(
    df: DataFrame,
    label: str = LABEL,
    key: str = KEY,
    test_fraction: float = 0.25,
    seed: int = 42,
    bucket_bits: int = 14,
) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each class's test share exact.

    Rows are ranked within their class by a seeded 64-bit hash of the key (ties
    by key), so the split is the same for every partitioning and row order.
    The ranking is a skew-safe running count: each class is cut into
    ``2**bucket_bits`` hash-range buckets, so the majority class is never
    ranked inside one task. Only two class counts reach the driver.
    """
    counts = {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect() if r[0] is not None}
    n = sum(counts.values())
    quota = split_quotas(n, counts.get(1, 0), test_fraction)
    h = F.xxhash64(F.lit(seed), F.col(key))
    shift = 64 - bucket_bits
    ranked = running_aggregate(
        df.withColumn("__h", h).withColumn("__b", F.shiftright(F.col("__h"), shift)),
        keys=[label],
        bucket="__b",
        order=[F.col("__h"), F.col(key)],
        measures=[("__rank", "sum", F.lit(1))],
    )
    quota_expr = F.when(F.col(label) == 1, F.lit(quota[1])).otherwise(F.lit(quota[0]))
    return ranked.withColumn(
        "split", F.when(F.col("__rank") <= quota_expr, F.lit("test")).otherwise(F.lit("train"))
    ).drop("__h", "__b", "__rank")


def split_balance(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows, positives and positive rate of each split ('train', 'test' always present)."""
    g = split.agg(
        *[F.count_if(F.col("split") == s).alias(f"{s}_rows") for s in ("train", "test")],
        *[F.count_if((F.col("split") == s) & (F.col(label) == 1)).alias(f"{s}_pos") for s in ("train", "test")],
    )
    rows = F.array(
        *[
            F.struct(F.lit(s).alias("split"), F.col(f"{s}_rows").alias("rows"), F.col(f"{s}_pos").alias("positives"))
            for s in ("train", "test")
        ]
    )
    return g.select(F.explode(rows).alias("r")).select(
        F.col("r.split").alias("split"),
        F.col("r.rows").cast("bigint").alias("rows"),
        F.col("r.positives").cast("bigint").alias("positives"),
        F.try_divide(F.col("r.positives").cast("double"), F.nullif(F.col("r.rows"), F.lit(0)).cast("double")).alias(
            "positive_rate"
        ),
    )


def split_leakage(split: DataFrame, patient: str = "patient_id") -> DataFrame:
    """Patients with admissions only in train, only in test, or in both; shared test rows."""
    per_patient = split.groupBy(patient).agg(
        F.count_if(F.col("split") == "train").alias("tr"),
        F.count_if(F.col("split") == "test").alias("te"),
    )
    return per_patient.agg(
        F.count_if((F.col("tr") > 0) & (F.col("te") == 0)).cast("bigint").alias("patients_train_only"),
        F.count_if((F.col("tr") == 0) & (F.col("te") > 0)).cast("bigint").alias("patients_test_only"),
        F.count_if((F.col("tr") > 0) & (F.col("te") > 0)).cast("bigint").alias("patients_both"),
        F.coalesce(F.sum(F.when(F.col("tr") > 0, F.col("te"))), F.lit(0)).cast("bigint").alias("test_rows_shared"),
    )


# ---- class weights ----------------------------------------------------------

def class_weight_table(train: DataFrame, label: str = LABEL) -> DataFrame:
    """Four rows (mode, class): 'balanced' n / (2 n_c) and 'ratio' n_0 / n_1 for positives, 1 for negatives."""
    c = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 0).alias("n0"),
        F.count_if(F.col(label) == 1).alias("n1"),
    )
    n, n0, n1 = (F.col(x).cast("double") for x in ("n", "n0", "n1"))
    rows = F.array(
        F.struct(F.lit("balanced").alias("mode"), F.lit(0).alias("cls"), F.col("n0").alias("rows"),
                 F.try_divide(n, F.nullif(2.0 * n0, F.lit(0.0))).alias("weight")),
        F.struct(F.lit("balanced").alias("mode"), F.lit(1).alias("cls"), F.col("n1").alias("rows"),
                 F.try_divide(n, F.nullif(2.0 * n1, F.lit(0.0))).alias("weight")),
        F.struct(F.lit("ratio").alias("mode"), F.lit(0).alias("cls"), F.col("n0").alias("rows"),
                 F.when(n0 > 0, F.lit(1.0)).alias("weight")),
        F.struct(F.lit("ratio").alias("mode"), F.lit(1).alias("cls"), F.col("n1").alias("rows"),
                 F.when(n1 > 0, F.try_divide(n0, F.nullif(n1, F.lit(0.0)))).alias("weight")),
    )
    return c.select(F.explode(rows).alias("r")).select(
        F.col("r.mode").alias("mode"),
        F.col("r.cls").cast("int").alias(label),
        F.col("r.rows").cast("bigint").alias("rows"),
        F.col("r.weight").cast("double").alias("weight"),
    )


def class_weights(train: DataFrame, label: str = LABEL, mode: str = "balanced") -> dict[int, float]:
    """Per-class weights as numbers (two class counts reach the driver)."""
    rows = class_weight_table(train, label).where(F.col("mode") == mode).collect()
    return {int(r[label]): (float(r["weight"]) if r["weight"] is not None else 0.0) for r in rows}


def weight_column(label: str, weights: dict[int, float]) -> Column:
    """Per-row weight expression for a ``weightCol``."""
    return F.when(F.col(label) == 1, F.lit(weights.get(1, 0.0))).otherwise(F.lit(weights.get(0, 0.0)))


# ---- scaling, one-hot and the feature vector -------------------------------

def _sql_str(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_double(v: float) -> str:
    return f"CAST('{v!r}' AS DOUBLE)"


@dataclass
class FeatureSpec:
    """Statistics learned on training rows, and the encoded feature names in order."""

    numeric: list[str]
    categorical: list[str]
    means: dict[str, float | None]
    stds: dict[str, float | None]
    categories: dict[str, list[str]]
    names: list[str] = field(default_factory=list)

    def __post_init__(self):
        if not self.names:
            self.names = [f"num__{c}" for c in self.numeric] + [
                f"cat__{c}_{v}" for c in self.categorical for v in self.categories[c]
            ]

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FeatureSpec":
        return cls(**json.loads(text))

    # Column expressions ----------------------------------------------------
    def z_sql(self, col: str) -> str:
        m, s = self.means[col], self.stds[col]
        if m is None:
            return "CAST(NULL AS DOUBLE)"
        centred = f"(CAST(`{col}` AS DOUBLE) - {_sql_double(m)})"
        return centred if not s else f"{centred} / {_sql_double(s)}"

    def indicator_sql(self, col: str, value: str) -> str:
        return f"CASE WHEN `{col}` = {_sql_str(value)} THEN 1.0D ELSE 0.0D END"

    def encoded_sql(self) -> list[str]:
        """SQL expressions of the encoded features, in name order."""
        exprs = [self.z_sql(c) for c in self.numeric]
        exprs += [self.indicator_sql(c, v) for c in self.categorical for v in self.categories[c]]
        return exprs


def fit_feature_spec(
    train: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
) -> FeatureSpec:
    """Learn means, population deviations and sorted categories from ``train``.

    One aggregate job; the driver receives two numbers per numeric column and
    the category vocabulary of each categorical column (bounded by the
    vocabulary, not by the data).
    """
    aggs = []
    for c in numeric:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"), F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    for c in categorical:
        aggs.append(F.array_sort(F.collect_set(F.col(c))).alias(f"v_{c}"))
    row = train.agg(*aggs).first()
    means = {c: row[f"m_{c}"] for c in numeric}
    stds = {c: row[f"s_{c}"] for c in numeric}
    cats = {c: sorted(row[f"v_{c}"] or []) for c in categorical}
    return FeatureSpec(list(numeric), list(categorical), means, stds, cats)


def encode(df: DataFrame, spec: FeatureSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Wide encoded columns named after ``spec.names`` (plus ``keep`` columns)."""
    exprs = [F.expr(sql).alias(name) for sql, name in zip(spec.encoded_sql(), spec.names)]
    return df.select(*keep, *exprs)


def feature_pipeline(spec: FeatureSpec, output_col: str = "features") -> PipelineModel:
    """A fitted, persistable preprocessing: SQL encoding then vector assembly."""
    slots = [f"__f{i}" for i in range(len(spec.names))]
    body = ", ".join(f"{sql} AS {slot}" for sql, slot in zip(spec.encoded_sql(), slots))
    sql_stage = SQLTransformer(statement=f"SELECT *, {body} FROM __THIS__")
    assembler = VectorAssembler(inputCols=slots, outputCol=output_col, handleInvalid="error")
    return PipelineModel(stages=[sql_stage, assembler])


def long_form(encoded: DataFrame, spec: FeatureSpec, key: str = KEY, with_position: bool = True) -> DataFrame:
    """One row per (row, feature): position, name and value, in feature order."""
    items = [
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("feature"), F.col(f"`{name}`").cast("double").alias("value"))
        for i, name in enumerate(spec.names)
    ]
    out = encoded.select(key, F.explode(F.array(*items)).alias("f"))
    cols = [key] + (["f.position"] if with_position else []) + ["f.feature", "f.value"]
    return out.select(*[F.col(c).alias(c.split(".")[-1]) for c in cols])


# ---- label hygiene and importance tables -----------------------------------

def valid_labels(df: DataFrame, label: str, out: str = "label") -> DataFrame:
    """Keep rows whose text label reads as a finite decimal; add it truncated to an int.

    '1', '1.0', ' 7.2 ' and '-3.9' are kept (as 1, 1, 7, -3); null, empty,
    'NaN', '7,2' or '<5' rows are dropped. A number outside the int range keeps
    its row, with a null label.
    """
    number = parse_decimal(label)
    return df.where(number.isNotNull()).withColumn(out, truncate_to_int(number))


def top_features(
    importance: DataFrame, k: int = 20, feature: str = "feature", value: str = "importance"
) -> DataFrame:
    """The ``k`` most important features (ties by name), with rank 1 the largest.

    ``value`` is read as a number; rows without one are dropped. Spark plans the limit
    as a distributed top-k (each task keeps ``k`` rows).
    """
    clean = importance.select(
        F.col(feature).cast("string").alias("feature"), null_nan(F.col(value).cast("double")).alias("importance")
    ).dropna()
    top = clean.orderBy(F.col("importance").desc(), F.col("feature").asc()).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    rank = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return top.select("feature", "importance", F.row_number().over(rank).cast("int").alias("rank"))
