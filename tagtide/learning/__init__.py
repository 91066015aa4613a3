"""Jobs that fit a model to the questions: classification, forecasting and clustering."""
