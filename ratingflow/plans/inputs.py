"""Shared inputs of the jobs: the parsed tables of one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratingflow.operators import loading
from ratingflow.operators.cf import CfModel
from ratingflow.sources import tables


def valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.valid_ratings(tables.read_ratings(spark, data_dir))


def request_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request lines other than header copies: line_no, user_id, business_id, truth, labelled."""
    return loading.parse_requests(tables.read_requests(spark, data_dir))


def labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_lines(spark, data_dir).where(F.col("labelled"))


def cf_model(spark: SparkSession, data_dir: str) -> CfModel:
    return CfModel.from_valid(valid_ratings(spark, data_dir))
