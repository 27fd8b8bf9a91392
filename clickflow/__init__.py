"""Click-log preprocessing and click-through modelling as Spark jobs.

Raw tab-separated click logs are repacked into positional Parquet columns,
typed, summarized into frequency-ranked dictionaries per categorical feature,
pruned, encoded into compact indices, and fed to an embedding-based click
model that is scored and trained with the per-example work on executors.
"""

from clickflow.spec import DEFAULT_SPEC, FeatureSpec, ModelSpec

__all__ = ["DEFAULT_SPEC", "FeatureSpec", "ModelSpec"]
