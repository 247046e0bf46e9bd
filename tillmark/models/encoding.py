"""Feature encoding for the churn models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, lit, try_divide, when
from pyspark.sql.types import ArrayType

from tillmark.models import scaling
from tillmark.models.scaling import FeatureScaler
from tillmark.operators.splitting import Period
from tillmark.sources.schemas import STRING, columns

# Churn model inputs. Recency is excluded because it determines which rows are included in the panel.
NUMERIC_FEATURES = (
    "frequency",
    "monetary",
    "avg_basket_value",
    "n_categories",
    "n_line_items",
    "tenure_days",
    "purchase_rate",
    "return_rate",
    "spend_last_30d",
    "spend_trend_ratio",
    "n_returns",
)
CATEGORICAL_FEATURES = ("value_tier", "region")

SCHEMA = columns(
    scaling=scaling.SCHEMA,
    labels=columns(**dict.fromkeys(CATEGORICAL_FEATURES, ArrayType(STRING))),
)


@dataclass(frozen=True)
class FeatureEncoder:
    """Standardises numeric features and one-hot encodes categorical ones. Fitted on training data only."""

    scaling: FeatureScaler
    labels: dict[str, list[str | None]]

    @classmethod
    def fit(cls, train_df: DataFrame) -> FeatureEncoder:
        labels = {
            name: distinct_labels(train_df, name) for name in CATEGORICAL_FEATURES
        }
        return cls(FeatureScaler.fit(train_df, NUMERIC_FEATURES), labels)

    @property
    def feature_names(self) -> list[str]:
        """A readable name for each element of the feature vector."""
        return self.scaling.features + [
            f"{name}_{'null' if value is None else value}"
            for name, values in self.labels.items()
            for value in values
        ]

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector. It is sparse at high cardinality, so more labels do not increase row size."""
        input_cols = [*self.scaling.names, *self._slot_columns]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features"
        ).transform(self._with_parts(df))
        # Drop the per-feature ML attribute metadata, which would be serialised with every training task.
        return assembled_df.select(
            *df.columns, col("features").alias("features", metadata={"encoded": True})
        )

    def with_columns(self, df: DataFrame, *keep_cols: Column | str) -> DataFrame:
        """Select ``keep_cols``, the scaled features and a one-hot array for each categorical feature."""
        onehot_arrays = [
            vector_to_array(col(name)).cast("array<int>").alias(name)
            for name in self._slot_columns
        ]
        return self._with_parts(df).select(
            *keep_cols, *self.scaling.names, *onehot_arrays
        )

    @property
    def _slot_columns(self) -> list[str]:
        return [f"{name}_onehot" for name in self.labels]

    def _with_parts(self, df: DataFrame) -> DataFrame:
        """Add the scaled and one-hot columns. Unseen labels get the dropped last index, so they encode as all zeros."""
        df = df.select("*", *self.scaling.columns())
        for (name, values), onehot_col in zip(self.labels.items(), self._slot_columns):
            if values:
                indexed = with_label_index(df, name, values, f"{name}_number")
                df = (
                    OneHotEncoder(inputCol=f"{name}_number", outputCol=onehot_col)
                    .fit(indexed)
                    .transform(indexed)
                )
            else:
                df = df.withColumn(
                    onehot_col, array_to_vector(array().cast("array<double>"))
                )
        return df


def class_weight(train: Period) -> Column:
    """Return the weight that balances the two classes in the training period, or null for rows outside it."""
    class_count = when(col("future_churn") == 1, train.churners).otherwise(
        train.rows - train.churners
    )
    return when(train.holds_row(), try_divide(lit(train.rows / 2), class_count))


def distinct_labels(df: DataFrame, column: str) -> list[str | None]:
    """Return the distinct values of a label column, sorted by code point with null last."""
    values = [value for (value,) in df.select(column).distinct().collect()]
    return sorted(values, key=lambda value: (value is None, value))


def with_label_index(
    df: DataFrame, input_col: str, labels: list[str | None], output_col: str
) -> DataFrame:
    """Add the index of each row's label in ``labels``, or ``len(labels)`` for an unseen label."""
    # Prefix non-null values so null gets its own label, distinct from the string "null".
    keys = ["null" if label is None else f"={label}" for label in labels]
    keyed_df = df.withColumn(
        "_label", coalesce(concat(lit("="), input_col), lit("null"))
    )
    return (
        StringIndexerModel.from_labels(keys, "_label", output_col, "keep")
        .transform(keyed_df)
        .drop("_label")
    )
