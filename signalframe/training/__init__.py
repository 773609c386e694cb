"""Distributed training and evaluation of networks, classifiers and fusion models."""
