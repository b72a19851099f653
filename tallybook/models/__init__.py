"""Models trained on accounting data. Spark aggregates the statistics; only fitted parameters are collected."""
