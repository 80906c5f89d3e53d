"""Every value of the feature table, the model matrix, the enriched spine and the staged traffic, rebuilt with pandas."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from tests.conftest import tables
from weekcast.plans import results as R

ANCHOR = pd.Timestamp(2018, 3, 16)
MEASURES = ["goods_click", "cart_click", "favorites_click", "sales_uv"]
LEVELS = [f"cat_level{i}_id" for i in range(1, 6)]
WEIGHTS = {8: 1.1, 9: 1.2, 10: 1.0, 11: 0.6, 12: 0.7, 13: 0.8, 14: 0.9}
RECENCY = {"train": [13, 7, 6, 5, 4, 5, 0, 1], "score": [13, 7, 6, 5, 4, 3, 2, 1]}


def read(scale: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables(scale), f"{name}.parquet"))


def with_week(df: pd.DataFrame) -> pd.DataFrame:
    day = pd.to_datetime(df["data_date"], format="%Y%m%d")
    return df.assign(data_date=day, own_week=(ANCHOR - day).dt.days // 7)


def weekly(df: pd.DataFrame, key: str, value: str, name: str) -> pd.DataFrame:
    """Weeks 0 to 14 as columns, zeros for quiet weeks of any key that has a row."""
    wide = df[df[key].notna()].pivot_table(index=key, columns="own_week", values=value, aggfunc="sum", dropna=False)
    return wide.reindex(columns=range(15)).fillna(0).add_prefix(f"{name}_")


def smoothed(y: np.ndarray) -> np.ndarray:
    """Filter and smoother over rows, newest week first, with unit variances."""
    mean, spread = [y[:, 0]], [0.5]
    for t in range(1, y.shape[1]):
        v = spread[-1] + 1
        gain = v / (v + 1)
        mean.append(mean[-1] + gain * (y[:, t] - mean[-1]))
        spread.append((1 - gain) * v)
    out = [mean[-1]]
    for t in range(y.shape[1] - 2, -1, -1):
        out.append(mean[t] + spread[t] / (spread[t] + 1) * (out[-1] - mean[t]))
    return np.stack(out[::-1], axis=1)


def spine(scale: str) -> pd.DataFrame:
    sales, daily = with_week(read(scale, "goodsale")), with_week(read(scale, "goodsdaily"))
    prices = pd.DataFrame({"sku_id": sales["sku_id"], **{
        c: pd.to_numeric(sales[c].str.replace(",", "")) for c in ("orginal_shop_price", "goods_price")}}).groupby("sku_id").mean()
    out = read(scale, "target_skus").merge(weekly(sales, "sku_id", "goods_num", "sales"), on="sku_id", how="left")
    out = out.merge(prices, on="sku_id", how="left")
    info = read(scale, "goodsinfo").astype({c: "Int64" for c in [*LEVELS, "brand_id", "goods_season"]})
    out = out.merge(read(scale, "goods_sku_relation").merge(info, on="goods_id"), on="sku_id", how="left")
    out["category_path"] = ["_".join("nan" if pd.isna(x) else str(x) for x in row) for row in out[LEVELS].values]
    for m in MEASURES:
        out = out.merge(weekly(daily, "goods_id", m, m), on="goods_id", how="left")
    first = daily.drop_duplicates("goods_id").set_index("goods_id")
    opened = (first["data_date"] - pd.to_timedelta(first["onsale_days"], unit="D")).rename("open_date")
    out = out.merge(opened, on="goods_id", how="left")
    smooth = smoothed(out[[f"sales_{k}" for k in range(15)]].to_numpy(float))
    return pd.concat([out.assign(discount=out["orginal_shop_price"] - out["goods_price"]),
                      pd.DataFrame(smooth, columns=[f"sales_smo_{k}" for k in range(15)])], axis=1)


def frame(rows: pd.DataFrame, name: str) -> pd.DataFrame:
    start, as_of = (7, ANCHOR) if name == "train" else (0, ANCHOR + pd.Timedelta(days=52))
    out = {c: rows[c] for c in ["sku_id", "goods_id", "brand_id", "goods_season", "cat_level1_id", "category_path",
                                "orginal_shop_price", "goods_price", "discount"]}
    out |= {"frame": name, "onsale": (as_of - rows["open_date"]).dt.days, "label": rows["sales_0"] if name == "train" else np.nan}
    for j in range(8):
        out[f"sales_lag_{j}"] = rows[f"sales_{start + j}"] * WEIGHTS.get(start + j, 1.0)
        out[f"smooth_lag_{j}"] = rows[f"sales_smo_{start + j}"]
        out |= {f"{m}_lag_{j}": rows[f"{m}_{start + j}"] for m in MEASURES}
    lags = np.stack([out[f"sales_lag_{j}"] for j in range(8)], axis=1)
    out["recency_score"] = sum(w * out[f"smooth_lag_{j}"] for j, w in enumerate(RECENCY[name])) / 41
    out["mean_sale"], out["median_sale"] = lags.mean(axis=1), np.median(lags, axis=1)
    for i in range(1, 9):
        for m, win in (("sales", "sales_win"), ("cart_click", "cart_win"), ("favorites_click", "favorites_win"), ("sales_uv", "uv_win")):
            out[f"{win}_{i}"] = sum(out[f"{m}_lag_{j}"] for j in range(i))
        out[f"click_win_{i}"] = out[f"goods_click_lag_{i - 1}"]
    return pd.DataFrame(out)


def features(scale: str) -> pd.DataFrame:
    rows = spine(scale)
    found = []
    for name in ("train", "score"):
        f = frame(rows, name)
        extra = {}
        for i in range(1, 9):
            sales, clicks = f[f"sales_win_{i}"], f[f"click_win_{i}"]
            for prefix, key in (("goods", "goods_id"), ("cat1", "cat_level1_id"), ("path", "category_path"), ("brand", "brand_id")):
                total = sales.groupby(f[key]).transform("sum").where(f[key].notna())
                extra[f"{prefix}_sales_total_{i}"] = total
                extra[f"{prefix}_share_{i}"] = sales / total.where(total != 0)
            click_total = clicks.groupby(f["goods_id"]).transform("sum").where(f["goods_id"].notna())
            extra[f"goods_click_total_{i}"] = click_total
            extra[f"click_share_{i}"] = clicks / click_total.where(click_total != 0)
            extra[f"sales_per_click_{i}"] = sales / clicks.where(clicks != 0)
            extra[f"path_sales_mean_{i}"] = sales.groupby(f["category_path"]).transform("mean")
            extra[f"path_deviation_{i}"] = sales - extra[f"path_sales_mean_{i}"]
            extra[f"path_rank_{i}"] = sales.groupby(f["category_path"]).rank()
        found.append(pd.concat([f, pd.DataFrame(extra)], axis=1))
    return pd.concat(found, ignore_index=True)


def assert_same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    assert len(got) == len(want)
    missing = [c for c in got.columns if c not in want.columns]
    assert not missing, missing
    got, want = (x.sort_values(keys).reset_index(drop=True) for x in (got, want))
    for c in got.columns:
        a, b = got[c], want[c]
        if a.dropna().map(lambda x: isinstance(x, (str, dt.date))).any():
            b = b.dt.date if str(b.dtype).startswith("datetime") else b
            same = (a == b) | (a.isna() & b.isna())
        else:
            same = np.isclose(pd.to_numeric(a).astype(float), pd.to_numeric(b).astype(float), rtol=1e-9, atol=1e-9, equal_nan=True)
        assert same.all(), (c, a[~same].head(3).tolist(), b[~same].head(3).tolist())


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_feature_table_and_model_matrix(spark, scale):
    want = features(scale)
    table = R.feature_table_result(spark, tables(scale))
    assert len(table.columns) > 200
    assert_same(table.toPandas(), want, ["frame", "sku_id"])
    assert_same(R.model_matrix(spark, tables(scale)).toPandas(), want, ["frame", "sku_id"])


def test_enriched_spine(spark):
    want = spine("sf0.01")
    want = want.assign(onsale_train=(ANCHOR - want["open_date"]).dt.days, onsale_score=(ANCHOR - want["open_date"]).dt.days + 52)
    assert_same(R.enrich_spine(spark, tables("sf0.01")).toPandas(), want, ["sku_id"])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_staged_traffic(spark, scale):
    relation = read(scale, "goods_sku_relation")
    goods = relation[relation["sku_id"].isin(read(scale, "target_skus")["sku_id"].dropna())]["goods_id"].dropna()
    daily = with_week(read(scale, "goodsdaily"))
    want = daily[daily["goods_id"].isin(goods)]
    want = want.assign(row_position=want.groupby("goods_id").cumcount() + 1)
    assert_same(R.stage_daily_result(spark, tables(scale)).toPandas(), want, ["goods_id", "row_position"])
