"""Prediction and clustering models, trained on historical data and applied to later data.

Entry points that take a ``model`` argument save the trained model to that directory. With
``retrain=False`` they load the saved model instead.
"""

from marketloom.models.categories import product_category_model
from marketloom.models.complaints import review_complaint_model
from marketloom.models.delivery import delivery_days_model, late_delivery_risk
from marketloom.models.forecast import daily_order_forecast
from marketloom.models.freight import freight_value_model
from marketloom.models.propensity import repeat_purchase_propensity
from marketloom.models.recommendations import product_recommendations
from marketloom.models.segments import customer_segments, delivery_zones

__all__ = [
    "customer_segments",
    "daily_order_forecast",
    "delivery_days_model",
    "delivery_zones",
    "freight_value_model",
    "late_delivery_risk",
    "product_category_model",
    "product_recommendations",
    "repeat_purchase_propensity",
    "review_complaint_model",
]
