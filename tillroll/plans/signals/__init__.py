"""Automation and abuse signals: transaction velocity, repeated payments, spend spikes and coordinated accounts."""
