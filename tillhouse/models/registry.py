"""Model registry that persists trained models in the warehouse for later scoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tillhouse.layout import TEXT, TIMESTAMP
from tillhouse.operators.frames import as_schema
from tillhouse.plans.lineage import BatchStamp
from tillhouse.sources.warehouse import Warehouse

CURRENT_MODELS = "current_models"


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a model to a new folder, registering it as the current version only once saved."""
    stamp = BatchStamp()
    folder = f"models/{name}/{stamp.batch_id}"
    model.save((warehouse.root / folder).uri)
    table = warehouse.audit[CURRENT_MODELS]
    table.create(as_schema({"name": TEXT, "folder": TEXT, "trained_at": TIMESTAMP}))
    table.put_records(
        [{"name": name, "folder": folder, "trained_at": stamp.at}], name, pinned=True
    )


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest model saved under ``name``."""
    entry = warehouse.audit[CURRENT_MODELS].read().filter(F.col("name") == name).first()
    if entry is None:
        raise LookupError(f"no such model: {name}")
    return PipelineModel.load((warehouse.root / entry.folder).uri)
