"""Shared made-up inputs for tests."""

from test_fixtures import COMPANIES, PRICES, frame

from stockyard import schemas


def core_inputs(spark):
    """The hand-made prices and companies: an unlisted ticker and a duplicated unpriced company."""
    return frame(spark, PRICES, schemas.PRICES), frame(spark, COMPANIES, schemas.LISTINGS)
