"""The whole pipeline over odd rows: what goes, what stays, and in which form."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from revscope.llm.corpus_jobs import read_vocabulary


def test_empty_table(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd_dir).count() == 0
