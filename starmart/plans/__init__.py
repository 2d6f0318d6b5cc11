"""Whole jobs composed from the operators: the batch star build and its reports."""

from starmart.plans.build import StarBuild

__all__ = ["StarBuild"]
