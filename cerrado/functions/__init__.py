"""cerrado.functions"""
