"""cerrado.sources"""
