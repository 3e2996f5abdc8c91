"""General-purpose DataFrame operators that Spark lacks, designed to handle skewed keys."""
