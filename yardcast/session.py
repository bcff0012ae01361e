"""SparkSession setup for running the jobs from the command line or in tests."""

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM never JIT-compiles larger methods; above this size Spark splits its generated code.
    HUGE_METHOD_LIMIT_KEY: "8000",
    # Micro-batches and epochs generate identical code; these two settings let them reuse it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Unix domain sockets cut latency for short Python tasks. On a cluster their paths may be too long.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    defaults = (
        DEFAULT_SETTINGS | LOCAL_SETTINGS
        if master and master.startswith("local[")
        else DEFAULT_SETTINGS
    )
    builder = SparkSession.builder.appName("yardcast").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily keep generated methods small enough to JIT-compile, unless a limit is set.

    Otherwise, sessions not created by `build_session` run many-column steps in the JVM interpreter.
    """
    is_configured = spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is not None
    return overriding(
        spark,
        (
            {}
            if is_configured
            else {HUGE_METHOD_LIMIT_KEY: DEFAULT_SETTINGS[HUGE_METHOD_LIMIT_KEY]}
        ),
    )
