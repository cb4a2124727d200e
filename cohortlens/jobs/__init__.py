"""Restartable jobs that keep the study's stored tables.

The entry points take a session, the input folder and optionally the folder of the store. Without one they
start a new store in the cluster's shared folder. The steps behind them take a `Network` and a `Store`.
"""
