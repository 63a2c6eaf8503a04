import os
import sys

import pandas as pd
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])  # for Spark's Python workers


@pytest.fixture(scope="session")
def spark():
    from scorewatch.session import build_session
    s = build_session("local[4]", app_name="scorewatch-tests", shuffle_partitions=8, driver_memory="8g")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    root = os.path.join(data_root, request.param)
    read = {n: pd.read_parquet(os.path.join(root, f"{n}.parquet"))
            for n in ("predictions", "outcomes", "models", "reference_rows", "partners")}
    read["predictions"]["scored_at"] = pd.DatetimeIndex(read["predictions"]["scored_at"]).tz_localize(None)
    log = read["predictions"].sort_values("logged_at", kind="stable").drop_duplicates("pred_id")
    known = read["outcomes"].dropna(subset=["label"]).sort_values(["observed_at", "outcome_id"])
    label = known.drop_duplicates("pred_id", keep="last").set_index("pred_id")["label"].astype(float)
    log = log.assign(label=log["pred_id"].map(label), version=log["model_version"].str.strip(" ").str.lower(),
                     month=log["scored_at"].dt.strftime("%Y-%m-01").pipe(pd.to_datetime).dt.date)
    return root, read, log
