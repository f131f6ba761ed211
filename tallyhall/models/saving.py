"""Save and load fitted MLlib models in the warehouse."""

import uuid

from pyspark.ml import Model

from tallyhall.sources.warehouse import Warehouse

# Floating-point sums vary in their last bits with task order, so predictions are rounded for reproducibility.
ROUNDING_DECIMALS = 6


def save_model(warehouse: Warehouse, name: str, model: Model) -> None:
    """Write the model to a new directory, then register it as the current version once the write succeeds."""
    path = f"{warehouse.root}/models/{name}/{uuid.uuid4().hex}"
    model.write().save(path)
    warehouse.set_mark(f"model/{name}", path)


def load_model(
    warehouse: Warehouse, name: str, model_class: type[Model]
) -> Model | None:
    path = warehouse.mark(f"model/{name}")
    return model_class.load(path) if path else None
