"""Single-machine reference implementations of the ridge baseline and its forecasts."""

import numpy as np
import pandas as pd

from spotcast.market import FEATURES
from spotcast.plans.baselines_sql import SPLIT_ROWS
from spotcast.plans.fragments_sql import RUNS
from spotcast.plans.live_frames_sql import SCORING_ROWS, SERVING_FEATURES
from tests.support import as_pandas, run_sql


class Ridge:
    """Ridge regression solved as ordinary least squares, with one extra row per penalised coefficient."""

    def __init__(self, train_df: pd.DataFrame) -> None:
        features = train_df[list(FEATURES)].astype(float)
        self.means = features.mean()
        self.scales = features.std(ddof=0).where(features.nunique() > 1, 1.0)
        self.intercept = train_df.price.mean()
        design_matrix = np.vstack(
            [(features - self.means) / self.scales, np.eye(len(FEATURES))]
        )
        target = np.append(train_df.price - self.intercept, np.zeros(len(FEATURES)))
        self.coefficients = pd.Series(
            np.linalg.lstsq(design_matrix, target)[0], list(FEATURES)
        )

    def predict(self, df: pd.DataFrame) -> pd.Series:
        """Predict prices, imputing null features with their training means."""
        z_scores = ((df[list(FEATURES)] - self.means) / self.scales).fillna(0)
        return self.intercept + z_scores @ self.coefficients


def split_rows(input_dir: str) -> pd.DataFrame:
    """Return the training features of the saved series with their ``split`` column."""
    return as_pandas(run_sql(SPLIT_ROWS, input_dir))


def ridge_forecasts(input_dir: str, model: Ridge | None = None) -> pd.DataFrame:
    """Score every run's hours, by default with a ridge model fitted on the saved series."""
    model = model or Ridge(split_rows(input_dir).query("split != 'test'"))
    sql = f"""
        SELECT * FROM ({SCORING_ROWS})
        JOIN {RUNS} USING (run_id)
        JOIN (SELECT run_id, ts, price AS real_price FROM ({SERVING_FEATURES})) USING (run_id, ts)
    """
    df = as_pandas(run_sql(sql, input_dir))
    return df.assign(
        pred_price=model.predict(df),
        imputed_features=df[list(FEATURES)].isna().sum(axis=1),
        run_date=to_local_time(df.as_of).dt.date,
    )


def to_local_time(timestamps: pd.Series) -> pd.Series:
    """Convert naive UTC timestamps to the market time zone."""
    return timestamps.dt.tz_localize("UTC").dt.tz_convert("Europe/Helsinki")
