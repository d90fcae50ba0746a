"""Inputs and outputs: feed tables, object listings, CSV objects, topics and
storage helpers."""
