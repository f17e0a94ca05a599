"""Select the database backend from the Spark config, so the same job can target JDBC or the Spark catalog."""

from pyspark.sql import SparkSession

from tripdock.sinks.catalog import CatalogDatabase
from tripdock.sinks.database import Database
from tripdock.sinks.jdbc import JdbcDatabase, JdbcSettings

JDBC_URL_SETTING = "spark.tripdock.jdbc.url"
JDBC_USER_SETTING = "spark.tripdock.jdbc.user"
JDBC_PASSWORD_SETTING = "spark.tripdock.jdbc.password"


def open_database(
    spark: SparkSession, name: str, location: str | None = None
) -> Database:
    """Return the JDBC database at ``spark.tripdock.jdbc.url`` if set, otherwise the catalog database ``name``."""
    config_keys = (JDBC_URL_SETTING, JDBC_USER_SETTING, JDBC_PASSWORD_SETTING)
    url, user, password = (spark.conf.get(key, None) for key in config_keys)
    return (
        JdbcDatabase(spark, JdbcSettings(url, user, password))
        if url
        else CatalogDatabase(spark, name, location)
    )
