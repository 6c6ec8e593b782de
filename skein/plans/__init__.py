"""Jobs and presets: the taxi big-tip workflow and the births CSV workflow."""
