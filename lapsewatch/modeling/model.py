"""The churn model: class-weighted gradient-boosted trees in a Spark ML pipeline."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lapsewatch.evaluation.scores import prediction
from lapsewatch.functions.cleaning import is_complete
from lapsewatch.modeling.examples import ClassCounts, class_weight
from lapsewatch.modeling.grids import Setting
from lapsewatch.modeling.splits import SEED
from lapsewatch.operators.skew import count_duplicates, expand_duplicates
from lapsewatch.schemas import FEATURES
from lapsewatch.session import materialize

# Chosen at the peak of the validation curve in the README; more or deeper trees overfit.
DEFAULT_HYPERPARAMS = Setting(
    n_estimators=12, max_depth=3, learning_rate=0.25, subsample=1.0
)
# A prepared row takes about 300 bytes, and each task reads and caches its partition as one block.
ROWS_PER_TASK = 500_000

VECTOR, LEAVES = "model_vector", "model_leaves"
_INPUT_PREFIX = "model_input_"
_CHANCES = "model_chances"
_MAX_FEATURE_VALUE = "3e38"


def _build_preprocessing_stages(
    features: Sequence[str], fills: Mapping[str, float]
) -> list:
    """Build the stages that produce the feature vector; they are saved with the classifier.

    Values are clipped and cast to single precision. This discards floating-point noise that depends
    on summation order and would otherwise make two fits on the same data differ.
    """

    def build_input_sql(name: str) -> str:
        clipped = (
            f"least(greatest(`{name}`, -{_MAX_FEATURE_VALUE}), {_MAX_FEATURE_VALUE})"
        )
        value = f"if(`{name}` IS NULL OR isnan(`{name}`), {fills.get(name, 'NULL')}, {clipped})"
        return f"float({value}) AS `{_INPUT_PREFIX}{name}`"

    statement = f"SELECT *, {', '.join(map(build_input_sql, features))} FROM __THIS__"
    input_columns = [_INPUT_PREFIX + name for name in features]
    return [
        SQLTransformer(statement=statement),
        VectorAssembler(
            inputCols=input_columns, outputCol=VECTOR, handleInvalid="keep"
        ),
    ]


@dataclass(frozen=True)
class ChurnModel:
    """A fitted pipeline that includes its feature order and missing-value handling."""

    pipeline: PipelineModel

    @classmethod
    def load(cls, location: str) -> "ChurnModel":
        """Load the model saved at `location`."""
        return cls(PipelineModel.load(location))

    def save(self, location: str) -> None:
        """Save as a standard Spark ML pipeline. `location` must not already exist."""
        self.pipeline.save(location)

    def publish(self, location: str) -> "ChurnModel":
        """Save and reload the model, so that scoring uses the persisted artifact."""
        self.save(location)
        return self.load(location)

    @property
    def trees(self) -> GBTClassificationModel:
        """The classifier in the final pipeline stage."""
        return self.pipeline.stages[-1]

    @property
    def features(self) -> list[str]:
        """The feature names, in vector order."""
        return [
            name.removeprefix(_INPUT_PREFIX)
            for name in self.pipeline.stages[1].getInputCols()
        ]

    def parameters(self) -> dict[str, str]:
        """Return all classifier parameters as strings for the run log."""
        return {
            param.name: str(value)
            for param, value in self.trees.extractParamMap().items()
        }

    def score(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Add `probability` and `prediction` to a batch or streaming DataFrame, without a shuffle.

        No rows are dropped: a row with a missing value that the model does not impute gets nulls.
        `extra_columns` may request the feature `VECTOR` and the leaf indices (`LEAVES`) as arrays.
        """
        leaf_params = {self.trees.leafCol: LEAVES} if LEAVES in extra_columns else {}
        is_scorable = is_complete([_INPUT_PREFIX + name for name in self.features])
        return (
            self.pipeline.transform(df, leaf_params)
            .select(
                *df.columns,
                *(vector_to_array(name).alias(name) for name in extra_columns),
                when(is_scorable, vector_to_array(_CHANCES)[1]).alias("probability"),
            )
            .withColumn("prediction", prediction("probability"))
        )


def tasks_per_fit(spark: SparkSession, n_concurrent_fits: int) -> int:
    """Divide the session's default parallelism evenly among concurrent fits, rounding up."""
    return -(-spark.sparkContext.defaultParallelism // n_concurrent_fits)


class TrainingSet:
    """Labelled rows, partitioned and materialized once for reuse across fits.

    Rows are hash-partitioned and sorted by their values and their index among duplicates. This
    makes a fit independent of input order and file layout, and spreads a heavily duplicated user
    across partitions to avoid skew. Each level of each tree runs a job of `n_tasks` tasks, by
    default one per core. If tasks would exceed `ROWS_PER_TASK` rows each, the partition count is
    raised to a multiple of `n_tasks`.
    """

    def __init__(
        self,
        examples: DataFrame,
        counts: ClassCounts,
        pos_weight: float | None = None,
        features: Sequence[str] = FEATURES,
        fills: Mapping[str, float] | None = None,
        n_tasks: int | None = None,
    ):
        counts.require_both("the training rows")
        n_tasks = n_tasks or examples.sparkSession.sparkContext.defaultParallelism
        n_tasks *= -(-counts.n_rows // (n_tasks * ROWS_PER_TASK))
        self._stages = _build_preprocessing_stages(features, fills or {})
        preprocessor, assembler = self._stages
        columns = [*assembler.getInputCols(), "is_churn"]
        indexed_df = expand_duplicates(
            count_duplicates(preprocessor.transform(examples).select(columns)), columns
        )
        sorted_df = indexed_df.repartition(
            n_tasks, *indexed_df.columns
        ).sortWithinPartitions(indexed_df.columns)
        weight = class_weight(pos_weight or counts.pos_weight)
        self._rows = materialize(
            assembler.transform(sorted_df).select(
                VECTOR, col("is_churn").alias("label"), weight.alias("weight")
            )
        )

    def fit(
        self, hyperparams: Setting = DEFAULT_HYPERPARAMS, seed: int = SEED
    ) -> ChurnModel:
        """Train the trees, checkpointing to the shared directory to truncate lineage."""
        classifier = GBTClassifier(
            featuresCol=VECTOR,
            weightCol="weight",
            maxIter=hyperparams.n_estimators,
            maxDepth=hyperparams.max_depth,
            stepSize=hyperparams.learning_rate,
            subsamplingRate=hyperparams.subsample,
            seed=seed,
        )
        gbt_model = classifier.fit(self._rows)
        gbt_model.setProbabilityCol(_CHANCES).setRawPredictionCol("").setPredictionCol(
            ""
        )
        return ChurnModel(PipelineModel([*self._stages, gbt_model]))

    def losses(self, model: ChurnModel) -> list[float]:
        """Return the weighted mean training log loss after each tree (Spark ML reports double)."""
        return [loss / 2 for loss in model.trees.evaluateEachIteration(self._rows)]
