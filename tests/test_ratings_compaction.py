"""Merging waiting rating deliveries into the stored ratings."""

import pytest
from pyspark.sql import functions as F

from marquee.plans.ratings_merge import upsert_ratings
from marquee.sources.tables import Inputs
from marquee.streaming import ratings as stored
from tests.helpers import data_dir, normalized


def test_deliveries_are_merged_by_bucket_and_a_crash_loses_nothing(spark, tmp_path, monkeypatch):
    i = Inputs(spark, data_dir("odd"))
    root, landing = f"{tmp_path}/store", f"{tmp_path}/landing"
    stored.seed_ratings(i.ratings, root, rows_per_bucket=200)
    run = lambda: stored.run_merge(spark, landing, root, f"{tmp_path}/checkpoint", max_files_per_trigger=1, compact_every=2)
    late, user = F.col("batch_id") <= 4, i.rating_updates.where("batch_id > 4").first()["user_id"]
    one_user = i.rating_updates.where(~late & (F.col("user_id") == user))
    one_user.coalesce(1).write.parquet(landing)
    before = stored.StoredRatings(spark, root)
    assert normalized(run().collect()) == normalized(upsert_ratings(i.ratings, one_user).collect())
    after = stored.StoredRatings(spark, root)
    assert before.n_buckets > 3 and sum(before.paths.get(b) != path for b, path in after.paths.items()) == 1

    # A merge that fails before it is committed leaves the old version and the waiting updates.
    rest = i.rating_updates.where(~(~late & (F.col("user_id") == user)))
    rest.repartition(3).write.mode("append").parquet(landing)
    write = stored.write_table
    monkeypatch.setattr(stored, "write_table", lambda df, where, name, *a: 1 / 0 if name == stored.VERSIONS else write(df, where, name, *a))
    with pytest.raises(Exception):
        run()
    monkeypatch.undo()
    assert stored.StoredRatings(spark, root).paths == after.paths
    expected = normalized(upsert_ratings(i.ratings, i.rating_updates).collect())
    assert normalized(run().collect()) == expected
    current = stored.StoredRatings(spark, root)
    assert current.waiting().isEmpty()
    assert normalized(current.rows().drop("batch_id").collect()) == expected
