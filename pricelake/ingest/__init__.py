"""Ingestion: plan and send requests, validate the responses and land them as raw documents."""
