"""Jobs for sales and marketing ledger journal lines, which arrive as long-format dashboard exports."""
