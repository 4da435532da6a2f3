"""Statistical models. Training runs on the executors; only model parameters are collected."""
