"""Training and inference: splits, features, classifiers, scores and image generation."""

from runloom.plans.training.classifiers import (
    image_classifier_training,
    text_classifier_training,
)
from runloom.plans.training.curves import image_training_curves
from runloom.plans.training.data_parallel import data_parallel_training
from runloom.plans.training.features import (
    image_feature_arrays,
    synthetic_labeled_vectors,
    tokenize_pad,
)
from runloom.plans.training.image_prompts import (
    prompt_image_generation,
    prompt_image_table,
)
from runloom.plans.training.scores import (
    classifier_accuracy,
    custom_metric_by_run,
    predicted_class_names,
)
from runloom.plans.training.splits import (
    epoch_shard_manifest,
    seeded_subsets,
    validation_tail_split,
)

__all__ = [
    "classifier_accuracy",
    "custom_metric_by_run",
    "data_parallel_training",
    "epoch_shard_manifest",
    "image_classifier_training",
    "image_feature_arrays",
    "image_training_curves",
    "predicted_class_names",
    "prompt_image_generation",
    "prompt_image_table",
    "seeded_subsets",
    "synthetic_labeled_vectors",
    "text_classifier_training",
    "tokenize_pad",
    "validation_tail_split",
]
