"""Jobs that train a cancellation model on the base booking features and score new exports."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bookspark.functions.bookings import customer_group_key
from bookspark.modeling.auc import auc_by_split
from bookspark.modeling.forest import Forest, importance_by_source
from bookspark.modeling.preprocessing import PLAIN_INPUTS, Preprocessor
from bookspark.modeling.split import SPLIT_COLUMN, filter_train_rows, with_split
from bookspark.schema import LABEL_COLUMN
from bookspark.sources.csv_files import write_csv_report
from bookspark.sources.tables import write_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CancellationModel:
    """A preprocessor and a random forest, both fitted on the same complete training rows."""

    recipe: Preprocessor
    forest: Forest

    @classmethod
    def fit(cls, split_df: DataFrame) -> "CancellationModel":
        """Fit on the training rows of bookings that already have a split column."""
        train_df = _filter_complete_rows(filter_train_rows(split_df))
        preprocessor = Preprocessor.fit(train_df, PLAIN_INPUTS)
        return cls(
            preprocessor,
            Forest.fit(
                preprocessor.transform(train_df, ["booking_id", LABEL_COLUMN]),
                preprocessor.kept,
            ),
        )

    def score(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` and ``cancel_probability`` for rows with all numeric inputs."""
        return self.forest.predict(
            self.recipe.transform(_filter_complete_rows(df), keep_columns), keep_columns
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return the feature importance of each input column."""
        return importance_by_source(
            spark, self.forest, self.recipe.features, PLAIN_INPUTS.names
        )

    def save(self, folder: str) -> None:
        """Save the preprocessor and the random forest."""
        self.forest.save(folder)
        self.recipe.save(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "CancellationModel":
        """Load a model written by ``save``."""
        preprocessor = Preprocessor.load(spark, folder)
        return cls(preprocessor, Forest.load(folder, preprocessor.kept))


def train_model(bookings: DataFrame, output: str) -> CancellationModel:
    """Fit the model on the train split of the bookings and save it."""
    model = CancellationModel.fit(with_split(bookings))
    model.save(output)
    return model


def evaluate_model(bookings: DataFrame, output: str) -> DataFrame:
    """Fit the model on the train split, score all splits, and return the persisted scores.

    Writes ``scores``, ``unscored`` (bookings with a missing numeric input) and ``auc.csv``.
    """
    split_df = with_split(bookings)
    model = CancellationModel.fit(split_df)
    scores_df = _write_scores(
        model, split_df, ["booking_id", SPLIT_COLUMN, LABEL_COLUMN], output
    )
    write_csv_report(auc_by_split(scores_df, "cancel_probability"), output, "auc")
    return scores_df


def score_export(cleaned: DataFrame, model: str, output: str) -> DataFrame:
    """Score a cleaned export with a saved model. Writes ``scores`` and ``unscored``."""
    saved_model = CancellationModel.load(cleaned.sparkSession, model)
    keep_columns = ["row_id", "hotel_target_encoded", "country_target_encoded"]
    return _write_scores(saved_model, cleaned, keep_columns, output)


def _filter_complete_rows(df: DataFrame) -> DataFrame:
    complete_df = df.filter(PLAIN_INPUTS.is_complete())
    return complete_df.withColumn("customer_group_key", customer_group_key())


def _write_scores(
    model: CancellationModel, df: DataFrame, keep_columns: Sequence[str], output: str
) -> DataFrame:
    unscored_df = df.filter(~PLAIN_INPUTS.is_complete())
    written_tables = write_tables(
        {"scores": model.score(df, keep_columns), "unscored": unscored_df}, output
    )
    log.info(
        "Left %d rows with a missing number unscored",
        written_tables["unscored"].count(),
    )
    return written_tables["scores"]
