"""Settings shared by the corpus jobs and the pipeline."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, crc32, lit

# Data mixture: source weights (assigned round-robin), size relative to the corpus, and maximum epochs per text.
WEIGHT_CYCLE = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2

# Low enough to keep a text that is an even mix of three known languages.
MIN_LANGUAGE_SCORE = 0.3

# Embedding whitening uses an integer grid: steps per unit, grid origin, and number of output components.
GRID_STEPS = 64
GRID_OFFSET = 1_000_000
COMPONENTS = 16


def held_out() -> Column:
    """Flag the one-third holdout split excluded from classifier training. Rows with a null `doc_id` are held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(True))
