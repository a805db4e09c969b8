"""Spark utilities that stay correct and keep partitions balanced under heavy key skew.

This package is domain-agnostic. Two session settings limit the data held by a single task or broadcast:
`spark.weirline.maxGroupRows` (see `groups`) and `spark.weirline.maxBroadcastBytes` (see `joins`).
"""
