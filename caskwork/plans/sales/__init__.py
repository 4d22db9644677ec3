"""Liquor sales: parsing, enrichment with alcohol content, consumption reports and audits."""
