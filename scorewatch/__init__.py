"""scorewatch: Spark-native monitoring of a binary credit-default classifier.

The library validates and scores requests, keeps a clean prediction log, profiles
data quality, tests feature and score drift against a labeled reference set,
estimates ROC-AUC before labels arrive (confidence-based performance estimation)
and audits realized performance once late labels land. Every operator takes and
returns Spark DataFrames; work is expressed with Spark SQL functions so that
Catalyst prunes columns, pushes filters into the Parquet scan and plans shuffles.
"""

__version__ = "0.1.0"
