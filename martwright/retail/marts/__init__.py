"""The star schema and the marts for marketing and finance."""
