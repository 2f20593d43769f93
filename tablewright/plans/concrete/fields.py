"""Table name and key, target and feature columns of the concrete dataset."""

TABLE = "concrete_mixes"
KEY = "mix_id"
STRENGTH = "csmpa"
INGREDIENTS = (
    "cement",
    "slag",
    "flyash",
    "water",
    "superplasticizer",
    "coarseaggregate",
    "fineaggregate",
)
INPUTS = (*INGREDIENTS, "age")
