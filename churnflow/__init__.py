"""churnflow: customer-retention analytics as Spark DataFrame jobs.

Events land in bronze, are deduplicated and validated into silver, enriched
into gold, profiled, turned into features, used to train and compare churn
classifiers with MLlib, scored, and watched for drift and service health.

Every public function maps DataFrames (or table folders) to DataFrames and
leaves physical planning to Catalyst and adaptive query execution.
"""

__version__ = "0.1.0"
