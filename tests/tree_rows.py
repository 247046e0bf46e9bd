"""Test data for binned tree models. Feature cardinality is low enough that all binning methods agree."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
from tillmark.models.encoding import NUMERIC_FEATURES


def create_panel_df(spark, num_rows):
    """Create a synthetic panel whose churn label depends only on ``monetary``."""
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        rng.random((num_rows, len(NUMERIC_FEATURES))), columns=NUMERIC_FEATURES
    )
    pdf["t0"] = [date(2024, 1, 1) + timedelta(45 * (i % 10)) for i in range(num_rows)]
    pdf["customer_id"], pdf["future_churn"] = pdf.index.astype(str), (
        pdf.monetary > 0.7
    ).astype("int32")
    return spark.createDataFrame(
        pdf.assign(
            value_tier="regular", region=rng.choice(["North", "South"], num_rows)
        )
    )
