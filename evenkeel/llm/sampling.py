"""Split labelled rows into a size-limited sample for classifier training and a holdout set."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64

MAX_LABELS = 1_000
# Hold out a quarter of each label's rows for calibration, even for rare labels.
MAX_SAMPLED_SHARE = 0.75
_HASH_RANGE = 1 << 52


def split_sample(
    df: DataFrame, label_col: str, sample_key: Column, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Return a class-balanced sample of at most ``max_rows`` rows, and the holdout rows.

    Rows are sampled by a hash of ``sample_key``, so the sample and its order do not depend on
    partitioning. Each label gets at least one row. Rows with a null label are excluded from both.
    """
    df = df.filter(col(label_col).isNotNull())
    hash_fraction = pmod(xxhash64(sample_key), lit(_HASH_RANGE)) / _HASH_RANGE
    label_stats = (
        df.groupBy(label_col)
        .agg(F.count("*"), F.min(hash_fraction))
        .orderBy(label_col)
        .take(MAX_LABELS + 1)
    )
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"{label_col} has more than {MAX_LABELS} values")
    if not label_stats:
        return df, df
    labels = lit([label for label, _, _ in label_stats])
    rates = [
        min(MAX_SAMPLED_SHARE, max_rows / len(label_stats) / count)
        for _, count, _ in label_stats
    ]
    sample_rate = map_from_arrays(labels, lit(rates))[col(label_col)]
    min_fraction = map_from_arrays(
        labels, lit([minimum for _, _, minimum in label_stats])
    )[col(label_col)]
    scaled_hash = (hash_fraction - min_fraction) / sample_rate
    return df.filter(scaled_hash < 1).orderBy(scaled_hash, label_col).limit(
        max_rows
    ), df.filter(scaled_hash >= 1)
