"""Published files against the tables they were written from, and the order of saves in the forecast store."""

from datetime import datetime, timedelta

from loadcast.operators.clean import CATEGORY_COLUMNS
from loadcast.operators.profile import category_dictionary
from loadcast.plans import cleaning, profiling, publishing
from loadcast.sources.exports import read_json, read_text
from loadcast.sources.forecasts import ForecastStore
from tests.oracle import assert_same, duck, tables_dir


def same(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_published_files_read_back_equal(spark, tmp_path):
    folder = tables_dir("odd")
    first, second = (publishing.publish(spark, folder, str(tmp_path)) for _ in range(2))
    assert first != second and publishing.newest_publication(spark, str(tmp_path)).endswith(second)
    clean = cleaning.build_clean_incidents(spark, folder)
    profile = profiling.numeric_profile(spark, folder)
    words = category_dictionary(clean, CATEGORY_COLUMNS)
    for out in (first, second):
        assert same(read_text(spark, f"{out}/clean_incidents", clean.schema), clean)
        assert same(read_json(spark, f"{out}/category_dictionary", words.schema), words)
        written = read_json(spark, f"{out}/numeric_profile", profile.schema)
        # Sums may differ in the last digits from one run to the next.
        assert same(*[df.select("dataset", "column_name", "n", "min", "q25", "q50", "q75", "max") for df in (written, profile)])
    assert publishing.newest_publication(spark, str(tmp_path / "none")) is None


def test_job_returns_the_written_forecasts(spark):
    folder = tables_dir("odd")
    assert_same(publishing.publish_results_job(spark, folder), duck(folder), publishing.PUBLISH_RESULTS_JOB_SQL)


def test_missing_forecasts_keep_their_place(spark, tmp_path):
    start = datetime(2024, 1, 1)
    rows = [("a", "m", start + timedelta(hours=k), y, yhat) for k, (y, yhat) in enumerate([(1.0, None), (0.0, 0.1), (None, 2.0)])] + [("b", "m", start, 1.5, None)]
    documents = publishing.forecast_documents(spark.createDataFrame(rows[::-1], "series_id string, metric string, ts timestamp_ntz, y double, yhat double"))
    publishing.write_json(documents, str(tmp_path / "out"))
    got = {r.series_id: tuple(r[2:]) for r in read_json(spark, str(tmp_path / "out"), documents.schema).collect()}
    assert got == {"a": (0.1, 0.0, [None, 0.1, 2.0], [1.0, 0.0, None]), "b": (None, None, [None], [1.5])}


def test_order_of_saves_and_repeats_change_nothing(spark, tmp_path):
    day = lambda n: datetime(2024, 1, n)
    run = lambda model, origin, *hours: [(model, "s", "m", day(origin), day(d), yhat) for d, yhat in hours]
    schema = "model string, series_id string, metric string, origin timestamp_ntz, ts timestamp_ntz, yhat double"
    runs = [run("x", 1, (2, 1.0), (3, 2.0)), run("x", 2, (3, None), (4, 4.0)), run("y", 1, (2, 9.0))]
    want = {("x", day(2), day(1), 1.0, 1), ("x", day(3), day(2), None, 2), ("x", day(4), day(2), 4.0, 1), ("y", day(2), day(1), 9.0, 1)}
    for number, order in enumerate([(0, 1, 2), (2, 0, 1)]):
        store = ForecastStore(spark, str(tmp_path / str(number)))
        assert store.latest().count() == 0
        # The first save of this run forecast an hour more, which must not come back.
        store.save(spark.createDataFrame(run("x", 1, (2, 5.0), (3, 5.0), (9, 5.0)), schema))
        for k in (*order, order[0]):
            store.save(spark.createDataFrame(runs[k], schema))
        assert {(r.model, r.ts, r.origin, r.yhat, r.n_runs) for r in store.latest().collect()} == want
