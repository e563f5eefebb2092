"""Scoring, segmentation and recommendation models."""
