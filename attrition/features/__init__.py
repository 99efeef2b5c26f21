"""Feature preparation as `pyspark.ml` stages, fitted on labelled data and applicable to any players."""
