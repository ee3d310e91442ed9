"""Encode master rows as feature vectors for clustering.

A vector holds ten standardised numeric features, then the one-hot indicators of four columns, then two label-encoded
features. At most sixteen entries are non-zero, so vectors are stored sparse, as ``struct<positions: array<int>, values:
array<double>>``, and their storage size doesn't depend on the number of categories.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    col,
    create_map,
    equal_null,
    expr,
    lit,
    nullif,
    stack,
    struct,
    when,
)

from buyerlens.operators.master import MEDIAN_IMPUTED_COLUMNS, FillValues, Master
from buyerlens.operators.points import Points
from buyerlens.support.bounded import (
    MAX_SMALL_ROWS,
    collect_if_small,
    create_local_dataframe,
)
from buyerlens.support.ranking import numbered
from buyerlens.support.scratch import materialize
from buyerlens.support.session import run_concurrently

# Features are listed in vector order.
SCALED_FEATURES = (
    "age",
    "satisfaction_score",
    "num_properties",
    "total_investment",
    "avg_sale_price",
    "avg_floor_area",
    "max_sale_price",
    "price_per_sqft",
    "is_investor",
    "loan_applied_flag",
)
ONE_HOT_FEATURES = ("client_type", "region", "referral_channel", "country")
LABEL_ENCODED_FEATURES = ("acquisition_purpose", "gender")
CATEGORICAL_FEATURES = (*ONE_HOT_FEATURES, *LABEL_ENCODED_FEATURES)

# Placeholder category for nulls in label-encoded columns; it sorts like any other value.
NULL_CATEGORY = "nan"

# Up to this many categories, an array lookup is faster than a join.
MAX_SHORT_LIST = 256

_MAX_SAFE_MAGNITUDE = 1e100
_CATEGORIES_SCHEMA = "feature string, category string"
_SCALES_SCHEMA = (
    "feature string, mean_value double, scale_value double, fill_value double"
)


def _category_column(feature: str) -> Column:
    return expr(
        f"coalesce({feature}, '{NULL_CATEGORY}')"
        if feature in LABEL_ENCODED_FEATURES
        else feature
    )


def _category_index(categories: list[str | None], value: Column) -> Column:
    index = (
        nullif(
            array_position(lit(categories).cast("array<string>"), value), lit(0)
        ).cast("int")
        - 1
    )
    return (
        when(value.isNull(), categories.index(None)).otherwise(index)
        if None in categories
        else index
    )


@dataclass(frozen=True)
class Vocabulary:
    """Categories seen in training: ``table`` holds feature, category and code, and ``sizes`` the count per feature.

    Codes are zero-based within a feature, in code point order, with nulls last. ``short_lists`` caches the categories
    of low-cardinality features. Those are encoded with an array lookup, and only the others need a join.
    """

    table: DataFrame
    sizes: Counter[str]
    short_lists: dict[str, list[str | None]]

    @classmethod
    def fit(
        cls, clients_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
    ) -> "Vocabulary":
        values_df = clients_df.select(
            *(_category_column(name).alias(name) for name in features)
        )
        return cls.of(
            values_df.unpivot([], list(features), "feature", "category").distinct()
        )

    @classmethod
    def of(cls, categories_df: DataFrame) -> "Vocabulary":
        """Build a vocabulary by assigning codes to distinct (feature, category) pairs."""
        collected = collect_if_small(categories_df)
        if collected is None:
            ranked_df = numbered(
                categories_df, "feature", [asc_nulls_last("category")], "code"
            )
            vocabulary_df = materialize(
                ranked_df.withColumn("code", expr("int(code - 1)")), "vocabulary"
            )
            return cls(
                vocabulary_df,
                Counter(dict(vocabulary_df.groupBy("feature").count().collect())),
                {},
            )

        categories_by_feature = defaultdict(list)
        for row in collected.sort_by("category").to_pylist():
            categories_by_feature[row["feature"]].append(row["category"])
        rows = [
            (name, category, code)
            for name in categories_by_feature
            for code, category in enumerate(categories_by_feature[name])
        ]
        return cls(
            create_local_dataframe(
                categories_df.sparkSession, rows, f"{_CATEGORIES_SCHEMA}, code int"
            ),
            Counter(collected["feature"].to_pylist()),
            {
                name: categories
                for name, categories in categories_by_feature.items()
                if len(categories) <= MAX_SHORT_LIST
            },
        )

    @property
    def slot_count(self) -> int:
        """The total number of one-hot indicators."""
        return sum(self.sizes[name] for name in ONE_HOT_FEATURES)

    @property
    def first_slots(self) -> dict[str, int]:
        """Each one-hot feature's starting offset within the one-hot section of the vector."""
        return dict(
            zip(
                ONE_HOT_FEATURES,
                accumulate((self.sizes[name] for name in ONE_HOT_FEATURES), initial=0),
            )
        )

    def with_codes(
        self, clients_df: DataFrame, features: Sequence[str] = CATEGORICAL_FEATURES
    ) -> DataFrame:
        """Add a ``<feature>_code`` column for each feature, null for values not seen in training."""
        code_columns = {}
        for name in features:
            if name in self.short_lists:
                code_columns[f"{name}_code"] = _category_index(
                    self.short_lists[name], _category_column(name)
                )
            else:
                codes_df = self.table.filter(f"feature = '{name}'").selectExpr(
                    "category", f"code AS {name}_code"
                )
                clients_df = clients_df.join(
                    codes_df, equal_null(_category_column(name), "category"), "left"
                ).drop("category")
        return clients_df.withColumns(code_columns)

    def indicator_slots(self, clients_df: DataFrame) -> DataFrame:
        """Return one row per client and one-hot feature, with its category, active slot and the total slot count."""
        stack_args = ", ".join(
            f"'{name}', {name}, {offset} + {name}_code"
            for name, offset in self.first_slots.items()
        )
        return self.with_codes(clients_df, ONE_HOT_FEATURES).selectExpr(
            "client_id",
            f"stack({len(ONE_HOT_FEATURES)}, {stack_args}) AS (feature, category, slot)",
            f"{self.slot_count} AS slot_count",
        )


@dataclass(frozen=True)
class ScalerStats:
    """A column's mean (``None`` if it has no values) and population standard deviation (1 if it is constant)."""

    mean: float | None
    deviation: float

    def standardize(self, column: str) -> Column:
        if self.mean is None:
            return lit(0.0)
        # Halving is exact and prevents the subtraction from overflowing for very large doubles.
        return expr(
            f"({column} * 0.5D - double('{self.mean / 2}')) / double('{self.deviation}') * 2"
        )


def _compute_column_stats(
    master: DataFrame, scale_factors: dict[str, float]
) -> dict[str, list]:
    """Return each column's min and max, and its mean and population standard deviation divided by its scale factor."""
    stats_template = "array(min({0}), max({0}), avg({0} / double('{1}')), stddev_pop({0} / double('{1}'))) AS {0}"
    return (
        master.selectExpr(
            *(stats_template.format(*item) for item in scale_factors.items())
        )
        .first()
        .asDict()
    )


def fit_scalers(master: DataFrame) -> dict[str, ScalerStats]:
    """Fit a standard scaler per numeric feature. MLlib's is unsuitable because it uses the sample standard deviation.

    If a column's squares would overflow or underflow, its statistics are recomputed after dividing by its maximum
    absolute value.
    """
    stats = _compute_column_stats(master, dict.fromkeys(SCALED_FEATURES, 1.0))
    scale_factors = {}
    for name, (min_value, max_value, _, _) in stats.items():
        if min_value is not None and not (
            math.isfinite(min_value) and math.isfinite(max_value)
        ):
            raise ValueError(
                f"The column {name} cannot be scaled, as it holds a value that is not finite"
            )
        if (
            min_value != max_value
            and not 1 / _MAX_SAFE_MAGNITUDE
            < max(-min_value, max_value)
            < _MAX_SAFE_MAGNITUDE
        ):
            scale_factors[name] = max(-min_value, max_value)
    if scale_factors:
        stats |= _compute_column_stats(master, scale_factors)

    def build_scaler(
        factor: float,
        min_value: float | None,
        max_value: float | None,
        mean: float,
        stddev: float,
    ) -> ScalerStats:
        # Detect constant columns with min == max, since summation error can make their stddev non-zero.
        return (
            ScalerStats(min_value, 1.0)
            if min_value == max_value
            else ScalerStats(mean * factor, stddev * factor or factor)
        )

    return {
        name: build_scaler(scale_factors.get(name, 1.0), *stats[name])
        for name in SCALED_FEATURES
    }


@dataclass(frozen=True)
class Encoding:
    """Fill values, scalers and vocabulary fitted on the training data, used to encode any client consistently."""

    fills: FillValues
    scales: dict[str, ScalerStats]
    vocabulary: Vocabulary

    @classmethod
    def fit(cls, master: Master) -> "Encoding":
        master_df = master.table
        fitted = run_concurrently(
            master_df.sparkSession,
            [lambda: fit_scalers(master_df), lambda: Vocabulary.fit(master_df)],
        )
        return cls(master.fills, *fitted)

    def save(self, path: str) -> None:
        num_files = 1 + self.vocabulary.sizes.total() // MAX_SMALL_ROWS
        tables = {
            "scales": self._scales_table().coalesce(1),
            "vocabulary": self.vocabulary.table.coalesce(num_files),
        }
        spark = self.vocabulary.table.sparkSession
        run_concurrently(
            spark,
            (
                lambda name=name: tables[name].write.parquet(f"{path}/{name}")
                for name in tables
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        scale_rows = {
            row.feature: row
            for row in spark.read.schema(_SCALES_SCHEMA)
            .parquet(f"{path}/scales")
            .collect()
        }
        return cls(
            {name: scale_rows[name].fill_value for name in MEDIAN_IMPUTED_COLUMNS},
            {
                name: ScalerStats(
                    scale_rows[name].mean_value, scale_rows[name].scale_value
                )
                for name in SCALED_FEATURES
            },
            Vocabulary.of(
                spark.read.schema(_CATEGORIES_SCHEMA).parquet(f"{path}/vocabulary")
            ),
        )

    @property
    def width(self) -> int:
        """The dimension of the feature vector."""
        return (
            len(SCALED_FEATURES)
            + self.vocabulary.slot_count
            + len(LABEL_ENCODED_FEATURES)
        )

    @property
    def first_positions(self) -> dict[str, int]:
        """Each feature's position in the vector; for a one-hot feature, the position of its first indicator."""
        return (
            {name: position for position, name in enumerate(SCALED_FEATURES)}
            | {
                name: len(SCALED_FEATURES) + slot
                for name, slot in self.vocabulary.first_slots.items()
            }
            | {
                name: position
                for position, name in enumerate(
                    LABEL_ENCODED_FEATURES, self.width - len(LABEL_ENCODED_FEATURES)
                )
            }
        )

    def _entries(self) -> dict[str, tuple[Column, Column]]:
        """Return each feature's position and value expressions, to be applied after ``Vocabulary.with_codes``."""
        offsets = self.first_positions
        sizes = self.vocabulary.sizes
        entries = {
            name: (lit(offsets[name]), self.scales[name].standardize(name))
            for name in SCALED_FEATURES
        }
        for name in ONE_HOT_FEATURES:
            position = expr(f"{offsets[name]} + coalesce({name}_code, 0)")
            entries[name] = (position, expr(f"double({name}_code IS NOT NULL)"))
        for name in LABEL_ENCODED_FEATURES:
            entries[name] = (
                lit(offsets[name]),
                expr(f"double(coalesce({name}_code, {sizes[name]}))"),
            )
        return entries

    def encode(self, master_df: DataFrame) -> DataFrame:
        """Add the ``features`` vector and ``unseen_values``, the number of categories not seen in training.

        An unseen one-hot value is encoded as all zeros; an unseen label gets the next unused code.
        """
        positions, values = zip(*self._entries().values())
        unseen_count_expr = " + ".join(
            f"int({name}_code IS NULL)" for name in CATEGORICAL_FEATURES
        )
        features = struct(
            array(*positions).alias("positions"), array(*values).alias("values")
        )
        return (
            self.vocabulary.with_codes(master_df)
            .withColumns(
                {"features": features, "unseen_values": expr(unseen_count_expr)}
            )
            .drop(*(f"{name}_code" for name in CATEGORICAL_FEATURES))
        )

    def points(self, master: Master) -> Points:
        """Encode the master table. Re-encoding on each read is cheaper than materialising, unless it needs a join."""
        encoded_df = self.encode(master.table)
        if len(self.vocabulary.short_lists) < len(CATEGORICAL_FEATURES):
            encoded_df = materialize(encoded_df, "points")
        return Points(encoded_df, master.count, self.width)

    def encode_long(self, master_df: DataFrame) -> DataFrame:
        """Return vectors in long format (client_id, position, feature, category, value), omitting zero indicators."""
        stack_args = []
        for name, (position, value) in self._entries().items():
            stack_args += [
                position,
                lit(name),
                col(name) if name in ONE_HOT_FEATURES else lit(None),
                value,
            ]
        entries = stack(lit(len(stack_args) // 4), *stack_args).alias(
            "position", "feature", "category", "value"
        )
        long_df = self.vocabulary.with_codes(master_df).select("client_id", entries)
        return long_df.filter(
            ~(col("feature").isin(*ONE_HOT_FEATURES) & (col("value") == 0))
        )

    def _scales_table(self) -> DataFrame:
        rows = [
            (name, scaler.mean, scaler.deviation, self.fills.get(name))
            for name, scaler in self.scales.items()
        ]
        return create_local_dataframe(
            self.vocabulary.table.sparkSession, rows, _SCALES_SCHEMA
        )

    def describe(self) -> DataFrame:
        """Return the fitted state with one row per position, or one per class for the two label-encoded features."""
        feature = col("feature")
        offset = create_map(
            *(lit(part) for item in self.first_positions.items() for part in item)
        )[feature]
        is_one_hot = feature.isin(*ONE_HOT_FEATURES)
        is_label = feature.isin(*LABEL_ENCODED_FEATURES)
        return (
            self._scales_table()
            .unionByName(self.vocabulary.table, allowMissingColumns=True)
            .select(
                when(is_one_hot, offset + col("code"))
                .otherwise(offset)
                .alias("position"),
                "category",
                when(is_one_hot, "one_hot")
                .when(is_label, "label")
                .otherwise("scaled")
                .alias("kind"),
                "feature",
                "mean_value",
                "scale_value",
                "fill_value",
                when(is_label, col("code")).alias("code"),
            )
        )

    def layout(self) -> DataFrame:
        """Return one row per vector position, with its feature and, for one-hot indicators, its category."""
        category_expr = "if(kind = 'one_hot', category, NULL) AS category"
        return (
            self.describe()
            .filter("coalesce(code, 0) = 0")
            .selectExpr("position", "feature", category_expr)
        )
