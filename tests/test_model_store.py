"""Model store: entries are built once, published atomically and keyed by inputs."""

from wattline.models import registry


def test_cached_table_builds_once_and_reuses(spark, tmp_path):
    calls = []

    def build():
        calls.append(1)
        return spark.range(5)

    first = registry.cached_table(spark, "unit", "fp-a", build)
    again = registry.cached_table(spark, "unit", "fp-a", build)
    assert first.count() == again.count() == 5 and len(calls) == 1
    other = registry.cached_table(spark, "unit", "fp-b", lambda: spark.range(2))
    assert other.count() == 2


def test_fingerprint_follows_input_files(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(3).write.parquet(path)
    a = registry.input_fingerprint(spark, [path], {"p": 1})
    assert a == registry.input_fingerprint(spark, [path], {"p": 1})
    assert a != registry.input_fingerprint(spark, [path], {"p": 2})
    spark.range(4).write.mode("append").parquet(path)
    assert a != registry.input_fingerprint(spark, [path], {"p": 1})
