"""Slow reference earnings models, fitted on a dense design matrix with one row per trip."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from kerbline.queries import shared_sql as sql
from tests.comparison import run_sql

MEASURES = ["trip_miles", "feelslike", "precip", "holiday"]
CATEGORIES = ["service", "weekday", "hour", "pulocationid", "preciptype"]


def load_model_rows(data_dir: str, trips_table: str = "valid") -> pd.DataFrame:
    """Load the ``valid`` or ``trimmed`` trips, joined to their complete weather readings."""
    statement = f"""
        WITH {sql.TRIPS_CTE}, {sql.WEATHER_CTE}, {sql.trim_steps("valid")}
        SELECT hvfhs_license_num AS service, day_of_week AS weekday, hour_of_day AS hour,
               pulocationid, preciptype, trip_miles, feelslike, precip, {sql.IS_HOLIDAY} AS holiday,
               earnings, earnings_per_hour, month, pickup_datetime, pickup_date,
               coalesce(borough, 'Unknown') AS borough,
               CASE WHEN hour_of_day IN (5, 6, 7) THEN 'commuter'
                    WHEN hour_of_day IN (22, 23) THEN 'nightlife' ELSE 'other' END AS regime
        FROM {trips_table} JOIN weather ON datetime = pickup_hour AND feelslike + precip IS NOT NULL
        LEFT JOIN zone_lookup ON locationid = pulocationid"""
    return run_sql(statement, data_dir).to_pandas()


def split(df: pd.DataFrame, test_month: int = 11) -> tuple[pd.DataFrame, pd.DataFrame]:
    return df[df.month < test_month], df[df.month == test_month]


def filter_seen_categories(test: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    return test[np.all([test[name].isin(train[name]) for name in CATEGORIES], axis=0)]


def terms(df: pd.DataFrame) -> pd.DataFrame:
    indicators = pd.get_dummies(df[CATEGORIES].astype(str), prefix_sep="=")
    return df[MEASURES].join(indicators).astype(float)


def rarest_terms(train: pd.DataFrame) -> list[str]:
    counts = {name: train[name].astype(str).value_counts() for name in CATEGORIES}
    return [f"{name}={max(n.index[n == n.min()])}" for name, n in counts.items()]


@dataclass
class ReferenceModel:
    label: str
    intercept: float
    weights: pd.Series
    penalty: float

    def predict(self, df: pd.DataFrame) -> pd.Series:
        features = terms(df).reindex(columns=self.weights.index, fill_value=0.0)
        return features @ self.weights + self.intercept

    def rmse(self, df: pd.DataFrame) -> float | None:
        return (
            ((df[self.label] - self.predict(df)) ** 2).mean() ** 0.5
            if len(df)
            else None
        )

    def errors(self, df: pd.DataFrame) -> tuple:
        """Return the RMSE and R-squared."""
        rmse, actual = self.rmse(df), df[self.label]
        return rmse, 1 - rmse**2 / actual.var(ddof=0) if actual.nunique() > 1 else None

    def objective(self, train: pd.DataFrame) -> float:
        return self.rmse(train) ** 2 / 2 + self.penalty


def fit(
    train: pd.DataFrame,
    label="earnings",
    l1=0.0,
    l2=0.0,
    without=None,
    baseline_df=None,
) -> ReferenceModel:
    """Fit least squares by SVD, or a regularised model by proximal gradient descent."""
    baseline_terms = rarest_terms(train if baseline_df is None else baseline_df)
    features = terms(train).drop(columns=baseline_terms, errors="ignore")
    target = train[label]
    columns = [
        t
        for t in features
        if features[t].nunique() > 1 and t.partition("=")[0] != without
    ]
    means = features[columns].mean()
    stds = features[columns].std(ddof=0)
    x = ((features[columns] - means) / stds).to_numpy()
    y = (target - target.mean()).to_numpy()
    l2 = l2 and l2 / y.std()
    scaled_weights = (
        _coordinate_descent(x, y, l1, l2)
        if l1 or l2
        else np.linalg.lstsq(x, y, rcond=1e-9)[0]
    )
    weights = scaled_weights / stds
    penalty = (
        l1 * np.abs(scaled_weights).sum() + l2 * scaled_weights @ scaled_weights / 2
    )
    return ReferenceModel(label, target.mean() - weights @ means, weights, penalty)


def _coordinate_descent(
    x: np.ndarray, y: np.ndarray, l1: float, l2: float
) -> np.ndarray:
    gram = x.T @ x / len(x) + l2 * np.eye(x.shape[1])
    xty = x.T @ y / len(x)
    step_size = 1 / np.linalg.norm(gram, 2)
    weights = np.zeros(x.shape[1])
    for _ in range(100_000):
        updated = weights + step_size * (xty - gram @ weights)
        weights, prev_weights = (
            np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0),
            weights,
        )
        if np.abs(weights - prev_weights).max() < 1e-13:
            break
    return weights
