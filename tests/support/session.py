"""Spark configuration tuned for thousands of small jobs dominated by compilation time."""

FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.driver.memory": "4g",
    "spark.sql.codegen.cache.maxEntries": "5000",
}
