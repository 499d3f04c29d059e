"""Select the most frequent words to broadcast to executors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 32


def select_common_words(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the ``word`` and ``count`` rows of at most ``limit`` of the most frequent short words.

    The cutoff comes from a log-scale histogram of a few hundred rows, which avoids a global sort.
    """
    short_words_df = counts_df.filter(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
    bucket_col = F.floor(8 * F.log2("count"))
    cumulative_count = 0
    for bucket, num_words in sorted(
        short_words_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        cumulative_count += num_words
        if cumulative_count > limit:
            return short_words_df.filter(bucket_col > bucket)
    return short_words_df
