"""The late-delivery model: exact stratified split, MLlib random forest, metrics and risk scores."""
