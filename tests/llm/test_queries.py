"""Test that queries match their reference SQL and executor code unpickles without the package."""

import importlib
import inspect
import pkgutil
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from stopclock import llm
from stopclock.llm import queries
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    assign_ids,
    make_texts_with_duplicates,
    stored,
    write_documents,
)


@pytest.mark.parametrize(
    ("query", "name", "columns"),
    [
        (queries.license_scan, "license_phrases", 6),
        (queries.perplexity_quality, "quality_measures", 7),
        (queries.substring_dedup, "unrepeated_words", 4),
    ],
)
def test_queries_match_reference_sql(spark, small_dir, tmp_path, query, name, columns):
    sample = stored(small_dir, "documents", "doc_id", "text").values()
    data_dir = write_documents(
        tmp_path, assign_ids([*make_texts_with_duplicates(4), *sample])
    )
    result = query(spark, data_dir)
    assert_matches_sql(
        result.select(result.columns[:columns]),
        queries.load_reference_sql(name),
        data_dir,
    )


def test_executor_functions_unpickle_without_package_installed():
    module_names = (
        module.name for module in pkgutil.iter_modules(llm.__path__, f"{llm.__name__}.")
    )
    members = (
        inspect.getmembers(importlib.import_module(n), inspect.isfunction)
        for n in module_names
    )
    signatures = {
        f: str(inspect.signature(f)) for functions in members for _, f in functions
    }
    executor_funcs = [
        f
        for f, sig in signatures.items()
        if "pyarrow" in sig and "DataFrame" not in sig
    ]
    script = "import pickle, sys; sys.modules['stopclock'] = None; pickle.load(sys.stdin.buffer)"
    assert len(executor_funcs) > 20
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(executor_funcs),
        check=True,
    )
