"""cerrado.operators"""
