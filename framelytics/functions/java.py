"""Loader for the few functions written in Java because Spark has no built-in JVM equivalent.

Each is compiled on first use by Janino, which ships with Spark, so there is no build step.
"""

from __future__ import annotations

from importlib import resources

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from framelytics.runtime import once_per_application, distribute_archive


@once_per_application
def java_functions(spark: SparkSession, name: str) -> JavaObject:
    """Compile this package's Java class ``name``, distribute it to the executors, and return an instance."""
    compiler = getattr(spark._jvm, "org.codehaus.janino.SimpleCompiler")()
    compiler.cook(resources.files(__package__).joinpath(f"{name}.java").read_text())
    class_files = {
        f"{class_name.replace('.', '/')}.class": bytes(code)
        for class_name, code in compiler.getBytecodes().items()
    }
    spark.sql(
        f'ADD JAR "{distribute_archive(spark, f"framelytics-{name}.jar", class_files)}"'
    )
    return compiler.getClassLoader().loadClass(f"framelytics.{name}").newInstance()
