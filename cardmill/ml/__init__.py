"""Preprocessing, training and evaluation with Spark ML. Only fitted values are collected to the driver."""
