"""DataFrame-to-DataFrame steps of the pipeline: messages, labels, datasets, models, evaluation."""
