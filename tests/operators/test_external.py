import pytest
from pyspark.errors import PythonException

from runloom.operators.external import RetryPolicy, call_with_retries, map_batches
from tests.support import collect_sorted


def fail(attempt):
    raise ConnectionError(attempt)


def test_exponential_backoff_is_capped_at_max_wait(monkeypatch):
    monkeypatch.setattr("random.uniform", lambda low, high: high)
    delays = []
    outcome = call_with_retries(
        fail, RetryPolicy(attempts=6, multiplier=2, max_wait=10), delays.append
    )
    assert (outcome.n_attempts, outcome.error.args, delays) == (
        6,
        (6,),
        [2, 4, 8, 10, 10],
    )


def test_makes_at_least_one_attempt():
    assert call_with_retries(fail, RetryPolicy(attempts=-1)).n_attempts == 1


def test_map_batches_limits_batch_size_and_retries_failures(spark):
    calls = []

    def fail_every_other_call(values):
        calls.append(values)
        if len(calls) % 2:
            raise TimeoutError
        return [[value * 2, len(values)] for value in values]

    mapped = map_batches(
        spark.range(0, 10, 1, 1),
        "id",
        "out",
        "array<int>",
        fail_every_other_call,
        4,
        RetryPolicy(2, 0),
    )
    assert collect_sorted(mapped) == [
        (i, (2 * i, 4 if i < 8 else 2)) for i in range(10)
    ]


@pytest.mark.parametrize(
    ("function", "message"),
    [(lambda values: 1 / 0, "ZeroDivision"), (lambda values: [], "0 results")],
)
def test_faulty_function_fails_job_instead_of_dropping_rows(spark, function, message):
    with pytest.raises(PythonException, match=message):
        map_batches(
            spark.range(0, 3, 1, 1), "id", "out", "int", function, 2, RetryPolicy(2, 0)
        ).collect()
